"""Row-level quality jobs over every submitted catalog record.

Each job evaluates one rule group in a single projection per record and
explodes the fired rules; none of them shuffles except the score roll-up.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.text import clean_country_codes, clean_list_ci, clean_text, clean_tokens
from cinesift.operators import rules
from cinesift.sources.tables import read_table

# Reference date for date rules in the registered jobs.
AS_OF = date(2026, 1, 1)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_records")


def synopsis_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing, short, few-word, placeholder and repetitive synopses."""
    return rules.rule_counts(_records(spark, root), rules.synopsis_rules())


def cast_issues(spark: SparkSession, root: str) -> DataFrame:
    """No cast, repeated people or billing order, odd cast sizes, unnamed characters."""
    return rules.rule_counts(_records(spark, root), rules.cast_rules())


def crew_issues(spark: SparkSession, root: str) -> DataFrame:
    """No crew, missing key jobs, repeated person-job pairs, job-department mismatches."""
    return rules.rule_counts(_records(spark, root), rules.crew_rules())


def temporal_issues(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Unparsable or inconsistent dates, far-future dates, impossible years and ages."""
    return rules.rule_counts(_records(spark, root), rules.temporal_rules(as_of))


def financial_issues(spark: SparkSession, root: str) -> DataFrame:
    """Budget and revenue problems on inflation-adjusted amounts."""
    return rules.rule_counts(_records(spark, root), rules.financial_rules())


def runtime_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing or implausible runtimes."""
    return rules.rule_counts(_records(spark, root), rules.runtime_rules())


def genre_runtime_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Runtimes outside the usual range of the record's first genre."""
    return rules.issues(_records(spark, root), rules.genre_runtime_rules()).select(
        "record_id", "rule", "severity", "n", "message"
    )


def rating_issues(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range ratings, disagreeing sources, zero counts, popular but low rated."""
    return rules.rule_counts(_records(spark, root), rules.rating_rules())


def external_id_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing or malformed source ids and out-of-range popularity."""
    return rules.rule_counts(_records(spark, root), rules.external_id_rules())


def threshold_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Dataset-quality warnings with the measured value."""
    r = _records(spark, root)
    return r.select("record_id", F.explode(rules.threshold_rules()).alias("w")).select(
        "record_id", "w.rule", "w.severity", "w.value"
    )


def source_id_checks(spark: SparkSession, root: str) -> DataFrame:
    """Ids, popularity, money ratio, unnamed cast and placeholder genres."""
    r = _records(spark, root)
    return r.select("record_id", F.explode(rules.source_id_rules()).alias("check"))


def record_completeness_score(spark: SparkSession, root: str) -> DataFrame:
    """0..1 completeness per record from five parts."""
    return _records(spark, root).select("record_id", rules.completeness_score().alias("score"))


def record_quality_issues(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Every rule group over every record; one issue row per finding."""
    return rules.all_issues(_records(spark, root), as_of)


def item_quality_score(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Weighted penalty score, validity and issue counts per record."""
    return rules.quality_scores(_records(spark, root), as_of)


def synopsis_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Normalised synopsis text and its token count per record."""
    r = _records(spark, root).select("record_id", clean_text(F.col("synopsis")).alias("clean"))
    return r.select("record_id", "clean", F.size(clean_tokens(F.col("clean"))).cast("int").alias("n_tokens"))


def list_field_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned keyword, company and country lists per record with metadata."""
    r = _records(spark, root).where(F.col("metadata").isNotNull())
    return r.select(
        "record_id",
        clean_list_ci(F.col("metadata.keywords")).alias("keywords"),
        clean_list_ci(F.col("metadata.production_companies")).alias("companies"),
        clean_country_codes(F.col("metadata.production_countries")).alias("countries"),
    )


def contract_v11_validation(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Catalog records checked against the current nested contract."""
    from cinesift.operators.contract import validate_v11

    return validate_v11(_records(spark, root), as_of)


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of records where each optional field is present and non-empty."""
    return rules.field_completeness(_records(spark, root))
