"""The preparation job: raw tables to labelled, chronologically split review views.

Each function taking ``(spark, tables_dir)`` reads the raw Parquet tables of one folder and
returns a DataFrame; ``tables_dir`` holds ``reviews.parquet``, ``members.parquet``, and so on.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.functions.dates import ORIGIN, SNAPSHOT
from revuelens.operators import dimensions as dims
from revuelens.operators import enrich
from revuelens.operators.reviews import kept_reviews
from revuelens.operators.splits import temporal_split
from revuelens.sources.tables import conform, read_table, table_path
from revuelens.sources.versions import digest, files_digest, stage


def load_kept_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table cut to one delivered copy per review id."""
    return kept_reviews(read_table(spark, tables_dir, "reviews"))


def labelled_reviews(spark: SparkSession, tables_dir: str, snapshot=SNAPSHOT) -> DataFrame:
    """Kept reviews with the six targets and their chronological split.

    Columns: the review columns, the targets and ``split``.
    """
    reviews = load_kept_reviews(spark, tables_dir)
    businesses = read_table(spark, tables_dir, "businesses", ["business_id", "review_count"])
    return temporal_split(enrich.with_targets(reviews, businesses, snapshot))


def review_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text view of every kept review with its split: id, split, stars, text and six targets."""
    df = labelled_reviews(spark, tables_dir)
    return df.select("review_id", "split", F.col("stars").alias("review_stars"),
                     F.col("text").alias("review_text"), *enrich.TARGETS)


def split_reviews(spark: SparkSession, tables_dir: str, splits: list[str]) -> DataFrame:
    """Labelled reviews of the given splits."""
    return labelled_reviews(spark, tables_dir).where(F.col("split").isin(splits))


def _dimensions(spark: SparkSession, tables_dir: str):
    members = read_table(spark, tables_dir, "members")
    profiles = dims.member_profile(members)
    businesses = dims.business_profile(read_table(spark, tables_dir, "businesses"))
    checkins = dims.checkin_summary(read_table(spark, tables_dir, "checkins"))
    return members, profiles, businesses, checkins


def metadata_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40-column metadata view with ``split``: every kept review joined and rewound."""
    members, profiles, businesses, checkins = _dimensions(spark, tables_dir)
    joined = enrich.enrich_reviews(load_kept_reviews(spark, tables_dir), members, profiles, businesses, checkins)
    return enrich.metadata_view(temporal_split(enrich.discount_joined(joined)))


class Preparation(NamedTuple):
    """The prepared reviews, and for each stage whether it was built in this run."""

    reviews: DataFrame
    rebuilt: dict[str, bool]


def prepare(spark: SparkSession, tables_dir: str, out_dir: str, snapshot=SNAPSHOT, origin=ORIGIN,
            reviews_path: str | None = None) -> Preparation:
    """Run the whole preparation job, writing under ``out_dir``.

    The joined table, the discounted one and the one with splits are stages. Each remembers the files
    and parameters it was made from: a restart or a second run takes those that still hold and builds
    the others. The text view and the 40-column metadata view, parted by split, are stored
    tables too; read them with :func:`revuelens.sources.versions.read_current`. ``reviews_path`` names a
    review table to use in place of that in ``tables_dir``.
    """
    reviews_path = reviews_path or table_path(tables_dir, "reviews")
    inputs = [files_digest(spark, path) for path in (
        reviews_path, *[table_path(tables_dir, name) for name in ("members", "businesses", "checkins")])]

    def join_dimensions() -> DataFrame:
        reviews = kept_reviews(conform(spark.read.parquet(reviews_path), "reviews"))
        return enrich.enrich_reviews(reviews, *_dimensions(spark, tables_dir))

    stages, joined_from = f"{out_dir.rstrip('/')}/_stages", digest(*inputs)
    joined, new_joined = stage(spark, f"{stages}/joined", joined_from, join_dimensions)
    made_from = digest(joined_from, snapshot, origin)
    discounted, new_discounted = stage(spark, f"{stages}/discounted", made_from,
                                       lambda: enrich.discount_joined(joined, origin, snapshot))
    split, new_split = stage(spark, f"{stages}/split", made_from, lambda: temporal_split(discounted))
    rebuilt = {"joined": new_joined, "discounted": new_discounted, "split": new_split}
    for name, view in (("text", enrich.text_view), ("metadata", enrich.metadata_view)):
        _, rebuilt[name] = stage(spark, f"{out_dir.rstrip('/')}/{name}", made_from, lambda view=view: view(split), ["split"])
    return Preparation(split, rebuilt)


def run_preparation(spark: SparkSession, tables_dir: str, out_dir: str, snapshot=SNAPSHOT, origin=ORIGIN) -> DataFrame:
    """Run the whole preparation job (see :func:`prepare`) and return rows and dates of each split."""
    return split_summary(prepare(spark, tables_dir, out_dir, snapshot, origin).reviews)


def split_summary(df: DataFrame, time: str = "date") -> DataFrame:
    """Row count and first and last non-null date of each split present."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("n_reviews"), F.min(time).alias("first_date"),
                                   F.max(time).alias("last_date"))
