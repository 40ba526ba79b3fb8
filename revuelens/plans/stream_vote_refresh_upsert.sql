-- uses: merge_vote_refresh
SELECT * FROM merge_vote_refresh
