"""Gift cleaning: the zero rule, the type exclusion rule, one-off donors,
sampling and the cut-off.

The order matters and follows the run definition: zero amounts are dropped
first; a donor with one flagged gift loses the whole history; one-off status
and exclusion are judged on every nonzero gift, including undated ones and
those after the cut-off; sampling draws whole donors; the cut-off comes last.

Inputs are gift rows bound by ``sources.tables.bind_gift_columns`` (one row
per gift id). Donor-level decisions are aggregated per donor with map-side
partial aggregation, so a donor holding a large share of the ledger costs
one small row per map task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.config import RunConfig
from almoner.functions.periods import period_of, period_start
from almoner.functions.ranking import hash_rank


def nonzero(gifts: DataFrame) -> DataFrame:
    """Drop amounts of exactly 0. Missing and negative amounts stay."""
    return gifts.filter(~F.col("amount").eqNullSafe(F.lit(0)))


def type_matches(gift_type: Column, pattern: str, case_sensitive: bool = False, regex: bool = True) -> Column:
    """Whether ``pattern`` is found anywhere in the type: as a regular expression,
    or as it stands without ``regex``."""
    quoted = pattern if regex else "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return gift_type.rlike(quoted if case_sensitive else "(?iu)" + quoted)


def type_flag(gift_type: Column, pattern: str, match_pattern: bool, exclude_nans: bool, case_sensitive: bool = False,
              regex: bool = True) -> Column:
    """Whether a gift's type makes its donor ineligible.

    The pattern is searched as in ``type_matches``; the result is negated when
    ``match_pattern`` is false. A null type is flagged exactly when ``exclude_nans`` is set.
    """
    found = type_matches(gift_type, pattern, case_sensitive, regex)
    return F.when(gift_type.isNull(), F.lit(bool(exclude_nans))).otherwise(found == F.lit(bool(match_pattern)))


def config_flag(cfg: RunConfig, gift_type: Column | None = None) -> Column:
    return type_flag(F.col("gift_type") if gift_type is None else gift_type, cfg.type_pattern, cfg.match_pattern,
                     cfg.exclude_nans, cfg.type_case_sensitive, cfg.type_regex)


def preview_type_rules(gifts: DataFrame, patterns: list[str]) -> DataFrame:
    """What each pattern would remove under every combination of the rule's four switches.

    Types are matched once for each donor and type. A donor then is a few counts, from which
    all combinations follow, so the ledger is read once however many rules there are."""
    searches = [(p, case, regex) for p in patterns for case in (False, True) for regex in (False, True)]
    types = considered_gifts(gifts).groupBy("donor_id", "gift_type").agg(F.count(F.lit(1)).alias("n"))
    found = [F.sum(F.when(type_matches(F.col("gift_type"), *search), F.col("n")).otherwise(0)).alias(f"found_{k}") for k, search in enumerate(searches)]
    donors = types.groupBy("donor_id").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("gift_type").isNull(), F.col("n")).otherwise(0)).alias("untyped"), *found)
    rules = []
    for k, (pattern, case, regex) in enumerate(searches):
        for match in (False, True):
            for untyped in (False, True):
                flagged = F.col(f"found_{k}") if match else F.col("n") - F.col("untyped") - F.col(f"found_{k}")
                rules.append(F.struct(
                    F.lit(pattern).alias("type_pattern"), F.lit(match).alias("match_pattern"), F.lit(untyped).alias("exclude_nans"),
                    F.lit(case).alias("case_sensitive"), F.lit(regex).alias("regex"), (flagged + F.col("untyped") if untyped else flagged).alias("flagged"), "n"))
    switches = ["type_pattern", "match_pattern", "exclude_nans", "case_sensitive", "regex"]
    kept = F.col("flagged") == 0
    return donors.select(F.inline(F.array(*rules))).groupBy(*switches).agg(
        F.sum("flagged").alias("flagged_gifts"), F.count_if(~kept).alias("removed_donors"), F.count_if(kept).alias("kept_donors"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept_gifts"))


def flag_gifts_for_runs(gifts: DataFrame, runs: list[RunConfig]) -> DataFrame:
    """(run_id, gift_id, flagged) for every run and nonzero gift, in one pass:
    each gift row expands into one row per run."""
    per_run = F.array(*[F.struct(F.lit(int(c.run_id)).cast("long").alias("run_id"),
                                 config_flag(c).alias("flagged")) for c in runs])
    return (nonzero(gifts).select("gift_id", F.explode(per_run).alias("r"))
            .select("r.run_id", "gift_id", "r.flagged"))


def considered_gifts(gifts: DataFrame) -> DataFrame:
    return nonzero(gifts.filter(F.col("donor_id").isNotNull()))


def donor_gift_status(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per donor: flagged and total nonzero gifts (any date), the only gift's
    date for one-off donors, and whether the donor has a gift before the
    cut-off."""
    g = considered_gifts(gifts)
    end = F.lit(cfg.history_end).cast("timestamp_ntz")
    return g.groupBy("donor_id").agg(
        F.count_if(config_flag(cfg)).alias("flagged_gifts"),
        F.count(F.lit(1)).alias("gifts"),
        F.max("gift_ts").alias("latest_ts"),
        F.count_if(F.col("gift_ts") < end).alias("history_gifts"),
    )


def excluded_donors(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Donors with at least one flagged gift: (donor_id, flagged_gifts, gifts)."""
    return (donor_gift_status(gifts, cfg).filter(F.col("flagged_gifts") > 0)
            .select("donor_id", "flagged_gifts", "gifts"))


def one_off_donors(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Eligible donors with exactly one nonzero gift row, judged before the
    cut-off so that later and undated gifts count: (donor_id, gift_ts)."""
    return (donor_gift_status(gifts, cfg)
            .filter((F.col("flagged_gifts") == 0) & (F.col("gifts") == 1))
            .select("donor_id", F.col("latest_ts").alias("gift_ts")))


def eligible_donors(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Donors that survive the type rule and, when the run asks, the one-off
    rule, before sampling and the cut-off: (donor_id)."""
    s = donor_gift_status(gifts, cfg).filter(F.col("flagged_gifts") == 0)
    if cfg.exclude_one_time_donors:
        s = s.filter(F.col("gifts") > 1)
    return s.select("donor_id")


def sample_donor_ids(donors: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly round-half-even(fraction x n) of n distinct donors, drawn by a
    seeded hash, so the same seed repeats the draw on any partitioning."""
    ranked = hash_rank(donors.select("donor_id").distinct(), ["donor_id"], seed,
                       rank_col="_draw", total_col="_n")
    keep = F.col("_draw") <= F.bround(F.col("_n") * F.lit(float(fraction)), 0)
    return ranked.filter(keep).select("donor_id")


def before_cutoff(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Keep gifts strictly before the month after the cut-off month; undated
    gifts drop here."""
    return gifts.filter(F.col("gift_ts") < F.lit(cfg.history_end).cast("timestamp_ntz"))


def with_period(gifts: DataFrame, step: str) -> DataFrame:
    return gifts.withColumn("period", period_start(period_of(F.col("gift_ts"), step), step))


def analysis_donors(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Donors whose gifts enter the analysis: eligible and, if the run samples,
    drawn. The draw is made among eligible donors before the cut-off."""
    donors = eligible_donors(gifts, cfg)
    if cfg.sample_fraction < 1.0:
        donors = sample_donor_ids(donors, cfg.sample_fraction, cfg.seed)
    return donors


def clean_gifts(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """The analysis gift set: nonzero gifts of donors kept by the run's rules,
    before the cut-off, with the gift's period start.

    Columns: gift_id, donor_id, gift_ts, period, amount, gift_type.
    """
    kept = considered_gifts(gifts).join(analysis_donors(gifts, cfg), "donor_id", "left_semi")
    return with_period(before_cutoff(kept, cfg), cfg.time_step).select(
        "gift_id", "donor_id", "gift_ts", "period", "amount", "gift_type")


def drop_one_off_donors(clean: DataFrame, one_offs: DataFrame) -> DataFrame:
    """Rows of the clean gift set whose donor is not a one-off donor."""
    return clean.join(one_offs.select("donor_id"), "donor_id", "left_anti").select(*clean.columns)


def sample_gifts(clean: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Every gift of a seeded share of the donors of ``clean``, none of others."""
    kept = sample_donor_ids(clean.select("donor_id"), fraction, seed)
    return clean.join(kept, "donor_id", "left_semi").select(*clean.columns)


def donor_funnel(gifts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct donors at each cleaning stage: raw, nonzero, eligible,
    one_off and in_history, with the number removed by each rule.

    One pass: every donor's gifts reduce to a few flags, then the flags are
    counted.
    """
    end = F.lit(cfg.history_end).cast("timestamp_ntz")
    is_nonzero = ~F.col("amount").eqNullSafe(F.lit(0))
    per_donor = gifts.filter(F.col("donor_id").isNotNull()).groupBy("donor_id").agg(
        F.count_if(is_nonzero).alias("nz"),
        F.count_if(is_nonzero & config_flag(cfg)).alias("flagged"),
        F.count_if(is_nonzero & (F.col("gift_ts") < end)).alias("hist"),
    )
    eligible = (F.col("nz") > 0) & (F.col("flagged") == 0)
    if cfg.exclude_one_time_donors:
        in_history_rule = eligible & (F.col("nz") > 1) & (F.col("hist") > 0)
    else:
        in_history_rule = eligible & (F.col("hist") > 0)
    if cfg.sample_fraction < 1.0:
        raise ValueError("donor_funnel counts the stages of an unsampled run")
    c = per_donor.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("nz") > 0).alias("nonzero"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & (F.col("nz") == 1)).alias("one_off"),
        F.count_if(in_history_rule).alias("in_history"),
    )
    def stage(o: int, name: str, donors: Column, removed: Column | None) -> Column:
        return F.struct(F.lit(o).alias("o"), F.lit(name).alias("stage"), donors.alias("donors"),
                        (removed if removed is not None else F.lit(None)).cast("long").alias("removed"))

    stages = F.array(
        stage(0, "raw", F.col("raw"), None),
        stage(1, "nonzero", F.col("nonzero"), F.col("raw") - F.col("nonzero")),
        stage(2, "eligible", F.col("eligible"), F.col("nonzero") - F.col("eligible")),
        stage(3, "one_off", F.col("one_off"), None),
        stage(4, "in_history", F.col("in_history"), F.col("eligible") - F.col("in_history")),
    )
    return c.select(F.inline(stages)).select("stage", F.col("donors").cast("long"),
                                             F.col("removed").cast("long"))
