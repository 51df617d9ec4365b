"""The source tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platecast.sources import storage
from platecast.sources.workspace import Workspace

LEVELS = (1, 2, 3)
SCORE_COLUMNS = tuple(f"score_lvl_{level}" for level in LEVELS)
SCORE_COLUMN_BY_LEVEL = dict(zip(LEVELS, SCORE_COLUMNS))
EXTERNAL_ID_COLUMNS = tuple(f"external_id_{slot}" for slot in range(4))
VOTES = ("cool", "funny", "useful")
COMPLIMENTS = (
    "cool",
    "cute",
    "funny",
    "hot",
    "list",
    "more",
    "note",
    "photos",
    "plain",
    "profile",
    "writer",
)


def _ddl_fields(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_VOTES_DDL = f"votes struct<{_ddl_fields(VOTES, 'int')}>"
_INSPECTION_SCHEMA = f"inspection_id bigint, inspection_date date, restaurant_id string, {_ddl_fields(SCORE_COLUMNS, 'int')}"

SCHEMAS = {
    "reviews": (
        f"review_id string, business_id string, user_id string, date string, stars int, text string, {_VOTES_DDL}, "
        "type string"
    ),
    "tips": "tip_no bigint, business_id string, user_id string, date string, text string, likes int, type string",
    "reviewers": (
        "user_id string, name string, member_since string, review_count int, average_stars double, fans int, "
        f"elite array<int>, friends array<string>, {_VOTES_DDL}, compliments struct<{_ddl_fields(COMPLIMENTS, 'int')}>, "
        "type string"
    ),
    "businesses": (
        "business_id string, name string, full_address string, city string, state string, latitude double, "
        "longitude double, stars double, review_count int, open boolean, categories array<string>, "
        "neighborhoods array<string>, attributes map<string, string>, "
        "hours map<string, struct<open string, close string>>, type string"
    ),
    "checkins": "business_id string, checkin_info map<string, bigint>, type string",
    "crosswalk": f"restaurant_id string, {_ddl_fields(EXTERNAL_ID_COLUMNS, 'string')}, line_no bigint",
    "inspections": _INSPECTION_SCHEMA,
    "submission_template": f"{_INSPECTION_SCHEMA}, line_no bigint",
    "drop_lines": "line_no bigint, feed string, raw_line string",
    "lexicon": (
        "word string, word_class string, lemma string, is_stop boolean, is_topic boolean, polarity double, "
        "subjectivity double, valence double, factor double"
    ),
    "word_vectors": "word string, vector array<float>",
    "area_aliases": "alias string, area string",
}


@dataclass(frozen=True)
class Tables:
    """A directory with one ``<table>.parquet`` file or subdirectory per source table, read as ``tables["reviews"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def workspace(self, job_name: str, out_dir: str | None = None) -> Workspace:
        """Return a job's output workspace: ``out_dir`` if given, else a new path under the checkpoint directory."""
        if out_dir is None:
            return Workspace(self.spark, storage.new_scratch_path(self.spark, job_name))
        return Workspace.of(self.spark, out_dir, map(self._path, SCHEMAS))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
