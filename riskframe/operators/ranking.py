"""Ranking metrics for how well scores separate bad borrowers from good ones: ROC curves, AUC, Gini and KS.

Operators take `scores` as returned by `select_valid_scores`, and evaluate every group of the `by`
columns (models, splits, partners, months) in a single query plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import exact_product
from riskframe.functions.scores import is_probability
from riskframe.operators.ordering import running_totals, add_quantile_slices
from riskframe.operators.relational import null_safe_join
from riskframe.sources.storage import materialize


def select_valid_scores(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the rows with a `score` in [0, 1] and a `label` of 0 (good) or 1 (bad)."""
    valid_df = df.filter(is_probability(F.col(score_col)) & F.col(label_col).isin(0, 1))
    return valid_df.withColumns(
        {"score": F.col(score_col), "label": F.col(label_col).cast("int")}
    )


def counted(scores: DataFrame) -> DataFrame:
    """Add `good` and `bad` count columns from `label`. Input without a label is treated as pre-aggregated.

    `Ranking.levels` is pre-aggregated, so it can be passed to any operator in place of the scores.
    """
    if "label" not in scores.columns:
        return scores
    is_good, is_bad = (F.col("label").eqNullSafe(label) for label in (0, 1))
    return scores.withColumns({"good": is_good.cast("int"), "bad": is_bad.cast("int")})


def class_counts() -> list[Column]:
    """Return the `n_good` and `n_bad` aggregate expressions for the output of `counted`."""
    return [F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")]


@dataclass(frozen=True)
class Ranking:
    """Cumulative class counts by score, from which each ranking metric takes a single aggregation.

    `levels` has one row per group and distinct score, with the class counts at that score (good, bad),
    below it (good_below, bad_below) and in the whole group (good_total, bad_total).
    """

    levels: DataFrame
    by: Sequence[str]

    @classmethod
    def of(cls, scores: DataFrame, by: Sequence[str]) -> "Ranking":
        """Build the ranking for groups of any size. Scores are scanned once and ties are aggregated into one row."""
        score_counts = (
            counted(scores)
            .groupBy(*by, "score")
            .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        )
        sliced_df = add_quantile_slices(
            materialize(score_counts, "score-ties"), F.col("score")
        )
        return cls(
            running_totals(
                sliced_df, by, "score", {"good": F.col("good"), "bad": F.col("bad")}
            ),
            by,
        )

    def materialized(self) -> "Ranking":
        """Materialize the ranking to shared storage so that multiple metrics reuse one sort."""
        return replace(self, levels=materialize(self.levels, "score-levels"))

    def roc_points(self) -> DataFrame:
        """Return the full ROC curve, with the bad (tp) and good (fp) rows rejected at each distinct score."""
        tp = _rejected_count("bad")
        fp = _rejected_count("good")
        return self.levels.select(
            *self.by,
            F.col("score").alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            F.try_divide(tp, "bad_total").alias("tpr"),
            F.try_divide(fp, "good_total").alias("fpr"),
        )

    def quality(self, *extra_aggs: Column) -> DataFrame:
        """Compute `extra_aggs` over the levels, followed by n_good, n_bad, auc, gini, ks and ks_score, per group.

        Metrics are null for single-class groups. Pair counts and CDF gaps use exact integer arithmetic.
        """
        good, bad = F.col("good"), F.col("bad")
        twice_concordant = exact_product(bad, 2 * F.col("good_below") + good)
        cdf_gap = F.abs(
            _tpr_minus_fpr(F.col("bad_below") + bad, F.col("good_below") + good)
        )
        aggregated_df = self.levels.groupBy(*self.by).agg(
            *extra_aggs,
            *class_counts(),
            F.sum(twice_concordant).alias("twice_won"),
            F.min(F.struct((-cdf_gap).alias("negated_gap"), "score")).alias("widest"),
        )
        n_pairs = exact_product(F.col("n_good"), F.col("n_bad")).cast("double")
        auc = F.try_divide(F.col("twice_won").cast("double"), 2 * n_pairs)
        metrics = {
            "auc": auc,
            "gini": 2 * auc - 1,
            "ks": F.try_divide((-F.col("widest.negated_gap")).cast("double"), n_pairs),
            "ks_score": F.when(n_pairs > 0, F.col("widest.score")),
        }
        return aggregated_df.withColumns(metrics).drop("twice_won", "widest")

    def youden_points(self) -> DataFrame:
        """Return the ROC point that maximizes Youden's J (tpr - fpr) for each group with both classes.

        Ties go to the highest score. If no score has a positive J, the threshold is null and both rates are 0.
        """
        tp = _rejected_count("bad")
        fp = _rejected_count("good")
        point = F.struct(
            _tpr_minus_fpr(tp, fp).alias("lead"),
            "score",
            (tp / F.col("bad_total")).alias("tpr"),
            (fp / F.col("good_total")).alias("fpr"),
        )
        has_positive_j = F.col("best.lead") > 0
        return (
            self.levels.filter((F.col("bad_total") > 0) & (F.col("good_total") > 0))
            .groupBy(*self.by)
            .agg(F.max(point).alias("best"))
            .select(
                *self.by,
                F.when(has_positive_j, F.col("best.score")).alias("threshold"),
                F.when(has_positive_j, F.col("best.tpr")).otherwise(0.0).alias("tpr"),
                F.when(has_positive_j, F.col("best.fpr")).otherwise(0.0).alias("fpr"),
            )
        )

    def recall_points(self, target_recall: float = 0.8) -> DataFrame:
        """Return the highest threshold that reaches `target_recall` for each group with bad rows."""
        target = Fraction(target_recall).limit_denominator(1_000_000)
        tp = _rejected_count("bad")
        bad_total = F.col("bad_total")
        meets_target = exact_product(tp, F.lit(target.denominator)) >= exact_product(
            bad_total, F.lit(target.numerator)
        )
        point = F.struct(
            F.col("score").alias("threshold"),
            (tp / bad_total).alias("recall"),
            (
                (F.col("good_below") + F.col("bad_below"))
                / (F.col("good_total") + bad_total)
            ).alias("approval_rate"),
        )
        candidates = self.levels.filter((bad_total > 0) & meets_target)
        return (
            candidates.groupBy(*self.by)
            .agg(F.max(point).alias("best"))
            .select(*self.by, "best.*")
        )


def score_histogram(
    scores: DataFrame, by: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Count good and bad rows in equal-width bins between each group's minimum and maximum score."""
    ranges = scores.groupBy(*by).agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    raw_bin = F.floor(F.try_divide((F.col("score") - low) * n_bins, span))
    bin_no = F.least(F.coalesce(raw_bin, F.lit(0)), F.lit(n_bins - 1)).cast("int")
    return (
        null_safe_join(counted(scores), materialize(ranges, "score-ranges"), by)
        .groupBy(*by, "low", "high", bin_no.alias("bin_no"))
        .agg(*class_counts())
        .select(
            *by,
            "bin_no",
            (low + F.col("bin_no") * span / n_bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * span / n_bins).alias("bin_high"),
            "n_good",
            "n_bad",
        )
    )


def _rejected_count(class_name: str) -> Column:
    return F.col(f"{class_name}_total") - F.col(f"{class_name}_below")


def _tpr_minus_fpr(n_bad: Column, n_good: Column) -> Column:
    """Return n_bad/bad_total - n_good/good_total, scaled by the common denominator so that ties compare exactly."""
    return exact_product(n_bad, F.col("good_total")) - exact_product(
        n_good, F.col("bad_total")
    )
