"""De-duplicated reviews: which copy stays, and what is carried through the shuffle for it."""

from revuelens.operators.reviews import kept_reviews

SCHEMA = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date timestamp_ntz"


def test_the_text_travels_once(spark):
    plan = kept_reviews(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().analyzed().toString()
    assert plan.count("struct(") == 1


def test_the_copy_with_most_votes_stays_whole(spark):
    copies = [("r", "u1", "b1", 1.0, 5, 0, 0, None, None), ("r", "u2", "b2", 2.0, 1, 1, 1, "text", None),
              (None, "u3", None, None, None, None, None, "a", None)]
    kept = kept_reviews(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {tuple(row) for row in kept} == {copies[0], copies[2]}
