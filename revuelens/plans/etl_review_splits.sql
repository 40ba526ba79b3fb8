SELECT review_id, split, stars AS review_stars, text AS review_text, votes, has_votes, vote_level,
       votes_td, vote_level_td, votes_tdbd
FROM review_splits
