"""Summaries, audits and data-quality checks of the raw, cleaned and staged tables.

All of them are aggregations: global ones reduce with map-side partial aggregates,
per-key ones shuffle only the grouped key and a few numbers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.functions import columns as C
from branchlens.session import DEFAULT_RUN_TS

MIN_DAILY_REVIEWS = 1000


def collection_summary(raw_branches: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Branches and reviews per bank, plus a totals row with bank_name NULL."""
    b = raw_branches.groupBy("bank_name").agg(F.count(F.lit(1)).alias("branches"))
    r = raw_reviews.groupBy("bank_name").agg(F.count(F.lit(1)).alias("reviews"))
    per_bank = b.join(r, "bank_name", "full").select(
        "bank_name",
        F.coalesce(F.col("branches"), F.lit(0)).cast("long").alias("branches"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
    )
    totals = per_bank.agg(
        F.coalesce(F.sum("branches"), F.lit(0)).cast("long").alias("branches"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
    ).select(F.lit(None).cast("string").alias("bank_name"), "branches", "reviews")
    return per_bank.unionByName(totals)


def collection_summary_lines(summary: DataFrame) -> DataFrame:
    """The run's text summary, one ``line`` per row with an ``order`` column."""
    totals = summary.where(F.col("bank_name").isNull())
    head = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("order"), F.format_string("Total branches: %d", "branches").alias("line")),
                F.struct(F.lit(1).alias("order"), F.format_string("Total reviews: %d", "reviews").alias("line")),
                F.struct(F.lit(2).alias("order"), F.lit("Branches per bank:").alias("line")),
            )
        ).alias("x")
    ).select("x.order", "x.line")
    banks = summary.where(F.col("bank_name").isNotNull()).select(
        F.lit(3).alias("order"), F.format_string("  %s: %d branches", "bank_name", "branches").alias("line"),
        F.col("bank_name").alias("_bank"),
    )
    return head.withColumn("_bank", F.lit(None).cast("string")).unionByName(banks)


def cleaning_summary(cleaned: DataFrame) -> DataFrame:
    real = C.real_number("rating")
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("bank_name").alias("unique_banks"),
        F.count_distinct("branch_name").alias("unique_branches"),
        F.avg(F.when(real, F.col("rating"))).alias("avg_rating"),
    )


def reviews_by_year(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("review_year").isNotNull())
        .groupBy("review_year").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("review_year"))
    )


def reviews_by_rating(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(C.real_number("rating"))
        .groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("rating"))
    )


def cleaning_audit(raw_reviews: DataFrame, updated: DataFrame) -> DataFrame:
    """Rows removed by the text filter and kept rows whose address changed."""
    both = raw_reviews.select(F.lit(1).alias("_in"), F.lit(0).alias("_kept"), F.lit(False).alias("_chg")).unionByName(
        updated.select(F.lit(0).alias("_in"), F.lit(1).alias("_kept"), F.col("address_changed").alias("_chg"))
    )
    j = both.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("_kept"), F.lit(0)).alias("rows_kept"),
        F.count_if(F.col("_chg")).alias("addresses_changed"),
    )
    removed = F.col("rows_in") - F.col("rows_kept")
    pct = F.when(F.col("rows_in") > 0, C.round_half_up(
        removed.cast("decimal(38,6)") * 100 / F.col("rows_in").cast("decimal(38,6)"), 2
    ))
    return j.select(
        F.col("rows_in").cast("long"), F.col("rows_kept").cast("long"), removed.cast("long").alias("rows_removed"),
        pct.alias("percent_removed"), F.col("addresses_changed").cast("long"),
    )


def load_verification(stg_branches: DataFrame, stg_reviews: DataFrame, sample: int = 5) -> DataFrame:
    """Row counts of both staged tables and their first ids (with text lengths for reviews).

    The sample is a top-k over ids, bounded by ``sample``; it is combined with the
    count in one aggregation.
    """
    parts = []
    for name, df, with_len in (("stg_branches", stg_branches, False), ("stg_reviews", stg_reviews, True)):
        length = F.length("review_text") if with_len else F.lit(None).cast("int")
        first = (
            df.where(F.col("id").isNotNull()).select("id", length.alias("_len"))
            .orderBy("id").limit(sample)
            .select("id", "_len", F.lit(0).alias("_n"))
        )
        counts = df.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("int").alias("_len"), "_n"
        )
        agg = first.unionByName(counts).agg(
            F.sum("_n").alias("row_count"),
            F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "_len")))).alias("_s"),
        )
        parts.append(agg.select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
            F.transform("_s", lambda s: s["id"]).alias("sample_ids"),
            (F.transform("_s", lambda s: s["_len"]) if with_len else F.lit(None).cast("array<int>")).alias(
                "sample_text_length"
            ),
        ))
    return parts[0].unionByName(parts[1])


def check_review_count(fact: DataFrame, as_of: _dt.date | str = DEFAULT_RUN_TS.date(),
                       minimum: int = MIN_DAILY_REVIEWS) -> DataFrame:
    """'OK' when more than ``minimum`` fact rows were loaded on ``as_of``."""
    n = fact.where(F.to_date("loaded_at") == C.date_literal(as_of)).agg(F.count(F.lit(1)).alias("loaded_today"))
    return n.select(
        F.col("loaded_today").cast("long"),
        F.when(F.col("loaded_today") > minimum, F.lit("OK"))
        .otherwise(F.lit(f"FAIL: Less than {minimum} reviews")).alias("status"),
    )


def sentiment_distribution(sentiment: DataFrame) -> DataFrame:
    """Count and percentage of each label, largest first."""
    counts = sentiment.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("count"))
    # One row per label: the total window is over a handful of rows.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "sentiment_label", F.col("count").cast("long"),
        C.round_half_up(F.col("count").cast("decimal(38,6)") * 100 / total.cast("decimal(38,6)"), 2).alias(
            "percentage"
        ),
    ).orderBy(F.col("count").desc(), F.col("sentiment_label"))


NAME_LIMIT = 255
DATE_TEXT_LIMIT = 100


def check_constraints(stg_branches: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Violations of the staging key, NOT NULL and length rules, per table and rule."""
    out = None
    for table, df, extra in (
        ("stg_branches", stg_branches, []),
        ("stg_reviews", stg_reviews, [("reviewer_name_length", "reviewer_name", NAME_LIMIT),
                                      ("review_date_length", "review_date", DATE_TEXT_LIMIT)]),
    ):
        dup = (
            df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit("id_unique").alias("rule"), "violations")
        )
        rules = [
            ("id_not_null", F.col("id").isNull()),
            ("bank_name_not_null", F.col("bank_name").isNull()),
            ("branch_name_not_null", F.col("branch_name").isNull()),
            ("bank_name_length", F.length("bank_name") > NAME_LIMIT),
            ("branch_name_length", F.length("branch_name") > NAME_LIMIT),
        ] + [(rule, F.length(c) > lim) for rule, c, lim in extra]
        counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
        long = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n, _ in rules
            ])).alias("x")
        ).select("x.rule", "x.violations")
        part = dup.unionByName(long).select(F.lit(table).alias("table_name"), "rule", "violations")
        out = part if out is None else out.unionByName(part)
    return out


def raw_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, blanks, NaNs and distinct values of every column of each table.

    One aggregation pass per table computes every column's figures at once.
    """
    out = None
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        cols = []
        for field in df.schema.fields:
            c = F.col(field.name)
            is_str = isinstance(field.dataType, T.StringType)
            is_dbl = isinstance(field.dataType, (T.DoubleType, T.FloatType))
            key = f"_{len(cols)}"
            aggs += [
                F.count_if(c.isNull()).alias(key + "n"),
                (F.count_if(C.is_blank(c)) if is_str else F.lit(0)).alias(key + "b"),
                (F.count_if(F.isnan(c)) if is_dbl else F.lit(0)).alias(key + "x"),
                F.count_distinct(c).alias(key + "d"),
            ]
            cols.append((field.name, key))
        row = df.agg(*aggs)
        long = row.select(
            F.explode(F.array(*[
                F.struct(
                    F.lit(name).alias("column_name"), F.col(key + "n").cast("long").alias("nulls"),
                    F.col(key + "b").cast("long").alias("blanks"), F.col(key + "x").cast("long").alias("nans"),
                    F.col(key + "d").cast("long").alias("distinct_values"),
                ) for name, key in cols
            ])).alias("x"),
            F.col("_rows").cast("long").alias("row_count"),
        ).select(
            F.lit(table).alias("table_name"), "x.column_name", "row_count", "x.nulls", "x.blanks",
            "x.nans", "x.distinct_values",
        )
        out = long if out is None else out.unionByName(long)
    return out


RAW_REVIEW_RULES = [
    "bank_name_null", "branch_name_null", "bank_name_length", "branch_name_length",
    "reviewer_name_length", "review_date_length", "scraped_at_unparsable", "rating_out_of_range",
]


def raw_review_violations(raw_reviews: DataFrame) -> DataFrame:
    """Every raw review with the list of staging rules it breaks (possibly empty)."""
    r = F.col("rating")
    checks = [
        F.col("bank_name").isNull(),
        F.col("branch_name").isNull(),
        F.length("bank_name") > NAME_LIMIT,
        F.length("branch_name") > NAME_LIMIT,
        F.length("reviewer_name") > NAME_LIMIT,
        F.length("review_date") > DATE_TEXT_LIMIT,
        F.col("scraped_at").isNotNull() & ~C.is_iso_local("scraped_at"),
        C.real_number(r) & ((r < 0) | (r > 5)),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(chk, F.lit(False)), F.lit(name)) for name, chk in zip(RAW_REVIEW_RULES, checks)]),
        lambda x: x.isNotNull(),
    )
    return raw_reviews.withColumn("reasons", reasons)


def validate_raw_reviews(raw_reviews: DataFrame) -> DataFrame:
    return raw_review_violations(raw_reviews).where(F.size("reasons") > 0).select("seq", "reasons")


def unparsed_review_dates(valid_reviews: DataFrame) -> DataFrame:
    t = C.strip_ws(F.lower("review_date"))
    return (
        valid_reviews.where(C.is_unparsed_relative_date("review_date"))
        .groupBy(t.alias("date_text"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("example_seq"))
    )


USUAL_WEEKS = 12


def volume_anomalies(raw_reviews: DataFrame) -> DataFrame:
    """Each bank's collected reviews per Monday week, against what the ``USUAL_WEEKS`` before it brought.

    ``expected`` is their median and ``spread`` 1.5 times the median distance from it, at least
    its square root and 1. A week over three spreads away is 'low' or 'high'. Weeks without
    reviews count as 0; the first weeks of all have nothing to be held against. Rows without a
    readable ``scraped_at`` are left out.
    """
    week = F.trunc(C.parse_iso_local("scraped_at").cast("date"), "week")
    found = raw_reviews.select("bank_name", week.alias("week_start")).where("week_start is not null")
    found = found.groupBy("bank_name", "week_start").agg(F.count("*").alias("reviews")).persist()
    first, last = found.agg(F.min("week_start"), F.max("week_start")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))
    empty = found.select("bank_name").distinct().select("bank_name", F.explode(weeks).alias("week_start"), F.lit(0).cast("long").alias("reviews"))
    whole = found.union(empty).groupBy("bank_name", "week_start").agg(F.sum("reviews").alias("reviews"))

    def median(values):
        ordered = F.array_sort(values)
        return (F.element_at(ordered, USUAL_WEEKS // 2) + F.element_at(ordered, USUAL_WEEKS // 2 + 1)) / F.lit(2.0)

    before = F.collect_list("reviews").over(Window.partitionBy("bank_name").orderBy("week_start").rowsBetween(-USUAL_WEEKS, -1))
    usual = whole.withColumn("_before", before).withColumn("expected", F.when(F.size("_before") == USUAL_WEEKS, median(F.col("_before"))))
    apart = median(F.transform("_before", lambda n: F.abs(n - F.col("expected"))))
    usual = usual.withColumn("spread", F.when(F.col("expected").isNotNull(), F.greatest(1.5 * apart, F.sqrt("expected"), F.lit(1.0))))
    status = (F.when(F.col("expected").isNull(), F.lit(None).cast("string"))
              .when(F.col("reviews") < F.col("expected") - 3 * F.col("spread"), "low")
              .when(F.col("reviews") > F.col("expected") + 3 * F.col("spread"), "high").otherwise("normal"))
    return usual.select("bank_name", "week_start", "reviews", "expected", "spread", status.alias("status"))
