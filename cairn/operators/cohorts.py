"""Temperature cohorts of organisms and their landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import join_model

LOW_MAX = 10.0
MEDIUM_MIN, MEDIUM_MAX = 20.0, 40.0


def cohort_of(topt: str = "topt_ave"):
    """``low`` for optimum <= 10, ``medium`` for 20..40 (both inclusive); null otherwise."""
    t = F.col(topt)
    return F.when(t <= LOW_MAX, F.lit("low")).when((t >= MEDIUM_MIN) & (t <= MEDIUM_MAX), F.lit("medium"))


def cohort_members(organisms: DataFrame) -> DataFrame:
    """``line_no, taxonomy_id, topt_ave, cohort`` of every organism in either cohort."""
    return organisms.select("line_no", "taxonomy_id", "topt_ave", cohort_of().alias("cohort")).where(
        F.col("cohort").isNotNull())


def first_medium(organisms: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` medium-cohort organisms in file order (a distributed top-n)."""
    return cohort_members(organisms).where(F.col("cohort") == "medium").orderBy("line_no").limit(n)


def ingest_members(organisms: DataFrame, medium_limit: int = 50) -> DataFrame:
    """All low-cohort organisms plus the first ``medium_limit`` medium ones."""
    members = cohort_members(organisms)
    return members.where(F.col("cohort") == "low").unionByName(first_medium(organisms, medium_limit))


def member_records(members: DataFrame, records: DataFrame) -> DataFrame:
    """Every record of every file requested for a member's taxon (repeats kept on both sides)."""
    return join_model(records, members.select("cohort", "line_no", "taxonomy_id"), on=["taxonomy_id"])


def members_without_records(members: DataFrame, records: DataFrame) -> DataFrame:
    taxa = records.select("taxonomy_id").distinct()
    return members.join(taxa, on="taxonomy_id", how="left_anti")
