"""Jobs that profile, validate, convert, deduplicate and split ratings."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.jobs import output_dir
from rankwise.jobs.lines import QUARANTINE_RATING_LINES_SQL
from rankwise.jobs.sql import DEDUPED, SPLIT, VALID
from rankwise.operators import prepare as prep
from rankwise.operators.als import validate_factor_tables as _validate_factors
from rankwise.session import stored, workspace
from rankwise.sources.lines import quarantine_rating_lines
from rankwise.sources.ratings_table import create_ratings_table, merge_into_ratings_table
from rankwise.sources.tables import item_factors, read_table, user_factors


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.valid_ratings(read_table(spark, data_dir, "ratings"))


def hash_split(spark: SparkSession, data_dir: str, seed: int = 0, ratio: float = 0.8) -> DataFrame:
    """Valid ratings with their side of the seeded hash split."""
    return prep.train_test_split(valid_ratings(spark, data_dir), ratio, seed, "hash")


def written_sides(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the hash split (seed 0, ratio 0.8), written once for reports that read them often."""
    split = prep.train_test_split(rows, 0.8, 0, "hash")
    return prep.sides(stored(split, f"{workspace(spark)}/rankwise/splits/{uuid4().hex}", "side"))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct items and rows of the valid ratings."""
    return prep.dataset_stats(valid_ratings(spark, data_dir))


DATASET_STATS_SQL = f"""
with valid as ({VALID})
select count(distinct user_id) as n_users, count(distinct item_id) as n_items, count(*) as n_ratings
from valid
"""


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with HyperLogLog++ distinct counts (1% standard error)."""
    return prep.approx_dataset_stats(valid_ratings(spark, data_dir))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ratings row, written once partitioned by status.

    ``<out>/ratings/status=ok`` is the clean table and ``<out>/ratings/status=bad``
    the quarantine, each row with its reason.
    """
    out = output_dir(spark, "validate_ratings", data_dir)
    labelled = prep.validate_ratings(read_table(spark, data_dir, "ratings"))
    stored_rows = stored(labelled, f"{out}/ratings", "status")
    cols = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
    return stored_rows.select(*cols, "status", "reason")


VALIDATE_RATINGS_SQL = """
select user_id, item_id, rating, rated_at, loaded_at,
       case when item_id is null or rating is null or isnan(rating) then 'bad' else 'ok' end as status,
       case when item_id is null then 'item_id'
            when rating is null or isnan(rating) then 'rating' end as reason
from ratings
"""


def validate_factor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor rows that cannot score: null, empty, wrong length or bad values."""
    return _validate_factors(user_factors(spark, data_dir), item_factors(spark, data_dir))


VALIDATE_FACTOR_TABLES_SQL = """
with rows as (
  select 'user' as side, user_id as id, features from user_vectors
  union all select 'item', item_id, features from item_vectors),
lengths as (select len(features) as n, count(*) as c from rows where len(features) > 0 group by 1),
rnk as (select n from lengths order by c desc, n asc limit 1),
labelled as (
  select side, id,
    case when features is null then 'null'
         when len(features) = 0 then 'empty'
         when (select count(*) from rnk) = 0 or len(features) <> (select n from rnk) then 'length'
         when len(list_filter(features, lambda x: x is null or isnan(x) or isinf(x))) > 0 then 'value'
    end as problem
  from rows)
select side, id, problem from labelled where problem is not null
"""


def to_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with an item as an interaction of strength 5.0."""
    return prep.to_implicit_ratings(read_table(spark, data_dir, "ratings"))


TO_IMPLICIT_RATINGS_SQL = """
select user_id, item_id, 5.0::double as rating from ratings where item_id is not null
"""


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid rating per pair: latest rated_at (NULL oldest), then highest rating."""
    return prep.dedupe_ratings(valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at"))


DEDUPE_RATINGS_SQL = f"""
with valid as ({VALID}), deduped as ({DEDUPED.format(src="valid")})
select user_id, item_id, rating, rated_at from deduped
"""


def merge_rating_lines_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed good lines of the raw file into the deduplicated ratings table.

    Lines are written once partitioned by status (bad ones are the quarantine);
    the merge rewrites only the parts of the table that the new rows change, and
    merging the same file again changes nothing.
    """
    out = output_dir(spark, "merge_rating_lines_into_ratings", data_dir)
    lines = quarantine_rating_lines(read_table(spark, data_dir, "rating_lines"))
    incoming = (stored(lines, f"{out}/lines", "status").where(F.col("status") == "ok")
                .select("user_id", "item_id", "rating", "rated_at"))
    existing = valid_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    create_ratings_table(existing, f"{out}/table")
    return merge_into_ratings_table(incoming, f"{out}/table")


MERGE_RATING_LINES_INTO_RATINGS_SQL = f"""
with q as ({QUARANTINE_RATING_LINES_SQL}),
valid as ({VALID}),
both_sides as (select user_id, item_id, rating, rated_at from valid
               union all select user_id, item_id, rating, rated_at from q where status = 'ok'),
merged as ({DEDUPED.format(src="both_sides")})
select user_id, item_id, rating, rated_at from merged
"""


def train_test_split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows labelled 'train' or 'test' by the seeded MD5 bucket (seed 0, ratio 0.8)."""
    return hash_split(spark, data_dir).select("user_id", "item_id", "rating", "rated_at", "side")


TRAIN_TEST_SPLIT_HASH_SQL = f"""
with valid as ({VALID}), split as ({SPLIT.format(src="valid")})
select user_id, item_id, rating, rated_at, side from split
"""


def train_test_split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows split row by row at random with seed 0, 80% train; written, then read back."""
    out = output_dir(spark, "train_test_split_random", data_dir)
    split = prep.train_test_split(valid_ratings(spark, data_dir), 0.8, 0, "random")
    return stored(split.select("user_id", "item_id", "rating", "rated_at", "side"), out)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's train and test (item_id, rating) lists, for users in both sides."""
    train, test = prep.sides(hash_split(spark, data_dir))
    return prep.user_histories(train, test)


USER_HISTORIES_SQL = f"""
with valid as ({VALID}), split as ({SPLIT.format(src="valid")}),
tr as (select user_id, list({{'item_id': item_id, 'rating': rating}} order by item_id, rating) as train
       from split where side = 'train' group by user_id),
te as (select user_id, list({{'item_id': item_id, 'rating': rating}} order by item_id, rating) as test
       from split where side = 'test' group by user_id)
select tr.user_id, train, test from tr join te using (user_id)
"""
