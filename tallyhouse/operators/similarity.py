"""Jaccard similarity join to find labs that use similar sets of reports.

Prefix filtering prunes candidates without false negatives. With each lab's reports sorted by ascending frequency,
similar labs must share several reports in their prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?",
2012). Reports are hashed into one fewer buckets than the required overlap, so two shared reports must fall in the same
bucket. Labs are joined only on such report pairs, and only within a size band. Larger bands use more buckets, keeping
a lab's pair count proportional to its report count. A hashed bit signature then prunes most false positives, and the
exact overlap is computed only for the remaining candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_in_tiles, join_lookup, spread
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.operators.silver import filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows

_SIGNATURE_WORDS = 8
_SHARED_PER_CLASS = 16


def find_similar_labs(
    df: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_reports: int = 10
) -> DataFrame:
    """Return all lab pairs with at least `min_reports` reports each and a Jaccard index of at least `min_jaccard`."""
    lab_reports = checkpoint_rows(
        filter_not_null(df, "entity", "report_name")
        .select("entity", "report_name")
        .distinct()
    )
    overlap_ratio = _min_overlap_ratio(min_jaccard)
    hamming_distance = " + ".join(
        f"bit_count(signature_s[{i}] ^ signature_l[{i}])"
        for i in range(_SIGNATURE_WORDS)
    )
    candidates = (
        generate_candidate_matches(lab_reports, min_jaccard, min_reports)
        .withColumn("sizes", expr("size_s + size_l"))
        .where(
            _build_threshold_predicate(
                f"least(size_s, reach_s, reach_l, (sizes - ({hamming_distance})) div 2)",
                overlap_ratio,
                "sizes",
            )
        )
        .select("entity_s", "entity_l", "sizes")
        .distinct()
    )
    overlaps = (
        candidates.join(lab_reports.withColumnRenamed("entity", "entity_s"), "entity_s")
        .join(
            lab_reports.withColumnRenamed("entity", "entity_l"),
            ["entity_l", "report_name"],
            "left_semi",
        )
        .groupBy("entity_s", "entity_l", "sizes")
        .agg(*named_columns(shared_reports="count(*)"))
    )
    return overlaps.where(
        _build_threshold_predicate("shared_reports", overlap_ratio, "sizes")
    ).selectExpr(
        "least(entity_s, entity_l) AS entity_a",
        "greatest(entity_s, entity_l) AS entity_b",
        "shared_reports",
        "shared_reports / (sizes - shared_reports) AS jaccard",
    )


def generate_candidate_matches(
    lab_reports: DataFrame, min_jaccard: Fraction, min_reports: int
) -> DataFrame:
    """Return one row per report-pair key shared by a smaller lab (`_s`) and a larger lab (`_l`)."""
    smaller_overlap_ratio = 2 * _min_overlap_ratio(min_jaccard)
    if smaller_overlap_ratio * min_reports <= 1:
        raise ValueError(
            "min_jaccard and min_reports must make similar labs share at least two reports"
        )
    ranked = _rank_shared_reports(lab_reports, min_reports)
    smaller = _build_report_pair_keys(
        ranked, "array(length(bin(size)))", smaller_overlap_ratio, min_jaccard
    )
    min_match_size = f"greatest({min_reports}, size * {min_jaccard.numerator} div {min_jaccard.denominator})"
    bands = f"sequence(length(bin({min_match_size})), length(bin(size)))"
    larger = checkpoint_rows(
        _build_report_pair_keys(ranked, bands, min_jaccard, min_jaccard)
    )
    key_counts = checkpoint_rows(
        larger.groupBy("key").agg(*named_columns(crowd="count(*)")).where("crowd > 1")
    )

    def prepare_join_side(pairs: DataFrame, suffix: str) -> DataFrame:
        suffixed_cols = (
            f"{name} AS {name}_{suffix}"
            for name in ("entity", "size", "reach", "signature")
        )
        return join_lookup(pairs, key_counts, "key").selectExpr(
            "key", "crowd", *suffixed_cols
        )

    candidates = join_in_tiles(
        prepare_join_side(smaller, "s"), prepare_join_side(larger, "l"), "key", "crowd"
    )
    return candidates.where(
        "size_s < size_l OR size_s = size_l AND entity_s < entity_l"
    )


def _rank_shared_reports(lab_reports: DataFrame, min_reports: int) -> DataFrame:
    """Rank each lab's reports by ascending frequency and keep those used by more than one lab.

    `remaining` is the suffix length: the current report plus all those ranked after it.
    """
    signature_words = ", ".join(
        f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))"
        for i in range(_SIGNATURE_WORDS)
    )
    labs = (
        lab_reports.selectExpr(
            "entity", f"pmod(hash(report_name), {64 * _SIGNATURE_WORDS}) AS bit"
        )
        .groupBy("entity")
        .agg(*named_columns(size="count(*)", signature=f"array({signature_words})"))
        .where(col("size") >= min_reports)
    )
    report_frequencies = lab_reports.groupBy("report_name").agg(
        *named_columns(lab_count="count(*)", place="1L")
    )
    ranked = join_lookup(
        join_lookup(lab_reports, labs, "entity"), report_frequencies, "report_name"
    )
    ranked = with_running_sums(
        ranked, ["entity"], ["lab_count", "report_name"], ["place"]
    )
    return checkpoint_rows(
        ranked.where("lab_count > 1").withColumn(
            "remaining", expr("size - place_so_far + 1")
        )
    )


def _build_report_pair_keys(
    ranked: DataFrame, bands: str, overlap_ratio: Fraction, min_jaccard: Fraction
) -> DataFrame:
    """Build join keys from the report pairs in each lab's prefix, for matching labs in the given size `bands`.

    `overlap_ratio` is the fraction of its reports that a lab must share. `reach` is an upper bound on the overlap,
    assuming the key is the first one the two labs have in common.
    """
    num_buckets = f"greatest(1, floor(pow(2, band - 1) * {float(min_jaccard)}D / {_SHARED_PER_CLASS}))"
    banded = ranked.withColumn("band", expr(f"explode({bands})"))
    banded = banded.select(
        "*",
        *named_columns(
            reach=f"remaining + {num_buckets}",
            kind=f"pmod(xxhash64(report_name), {num_buckets})",
        ),
    )
    group_cols = ["entity", "band", "kind"]
    prefixes = spread(
        banded.where(_build_threshold_predicate("reach", overlap_ratio, "size")),
        *group_cols,
    ).groupBy(*group_cols, "size", "signature")
    return (
        prefixes.agg(
            *named_columns(
                reports="sort_array(collect_list(struct(reach, report_name)), false)"
            )
        )
        .selectExpr("*", "posexplode(reports) AS (place, later)")
        .selectExpr("*", "explode(slice(reports.report_name, 1, place)) AS earlier")
        .select(
            "entity",
            "size",
            "signature",
            "later.reach",
            *named_columns(key="xxhash64(band, earlier, later.report_name)"),
        )
    )


def _min_overlap_ratio(min_jaccard: Fraction) -> Fraction:
    """Convert a Jaccard threshold to the minimum overlap as a fraction of the sum of both set sizes."""
    return min_jaccard / (1 + min_jaccard)


def _build_threshold_predicate(
    value_expr: str, ratio: Fraction, total_expr: str
) -> str:
    """Build `value_expr >= ratio * total_expr` in integer arithmetic, so pairs exactly on the threshold are kept."""
    return f"{value_expr} * {ratio.denominator} >= {total_expr} * {ratio.numerator}"
