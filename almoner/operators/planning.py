"""Contact planning: every feasible contact plan of each plannable donor is
scored by the propensity model and the best one is kept.

A plan is ``H`` contact counts, one per planned period, each within the
per-period bounds, with a total within the budget. The planned periods are
the donor's last real panel row and the ``H - 1`` projected rows after it.
Exposure under a plan restarts from the last real row's exposure, which the
plan leaves unchanged (its first contact has no effect but still uses
budget), then follows ``e[k] = decay x e[k-1] + contacts[k]``.

The model's log-odds of planned period ``k`` is ``a[k] + b[k] x exposure``
(see ``operators.model``), so a donor is reduced to ``2H`` numbers and one
exposure, computed once by the window features. Plans are never joined to
donors and are numbered ``0 .. base**H - 1`` in lexicographic order.

Plans that begin with the same contacts share the probabilities of those
periods. Period ``k`` has only ``base**k`` different ones, so all plans of a
donor take about as many exponentials as there are plans, not ``H`` times as
many. A task works out this tree for a batch of donors at once and keeps the
best plan of each. Donor rows are independent, so the search adds no shuffle,
and it is exact for any bounds.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.operators.model import Coefficients, sigmoid
from almoner.operators.scaling import FeatureScale

# Workers need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBJECTIVES = ("rms", "mean")


@lru_cache(maxsize=None)
def plan_count(horizon: int, lower: int, upper: int, budget: int) -> int:
    """Number of feasible plans, by dynamic programming over the periods."""
    ways = {0: 1}
    for _ in range(horizon):
        nxt: dict[int, int] = {}
        for total, n in ways.items():
            for c in range(lower, upper + 1):
                if total + c <= budget:
                    nxt[total + c] = nxt.get(total + c, 0) + n
        ways = nxt
    return sum(ways.values())


def _digits(idx: Column, horizon: int, lower: int, upper: int) -> list[Column]:
    """Contacts of each planned period for plan number ``idx``: its digits in
    base ``upper - lower + 1``, most significant first, plus ``lower``."""
    base = upper - lower + 1
    out = []
    if base & (base - 1) == 0:
        bits = base.bit_length() - 1
        for k in range(horizon):
            d = F.shiftright(idx, bits * (horizon - 1 - k)).bitwiseAND(F.lit(base - 1))
            out.append((F.lit(lower) + d).cast("int"))
        return out
    for k in range(horizon):
        p = base ** (horizon - 1 - k)
        d = F.pmod(F.floor(idx / F.lit(float(p))).cast("long"), F.lit(base)) if p > 1 else F.pmod(idx, F.lit(base))
        out.append((F.lit(lower) + d).cast("int"))
    return out


def _endings(horizon: int, lower: int, upper: int, budget: int) -> list[list[list[int]]]:
    """For each period and number of contacts left, how many feasible plans go on with fewer than ``c`` contacts
    above the lower bound, for every ``c`` from 0 to one more than there may be."""
    ways = [1] * (budget + 1)  # of the periods after this one, by contacts left
    table = []
    for _ in range(horizon):
        rows = []
        for left in range(budget + 1):
            below = [0]
            for c in range(lower, upper + 1):
                below.append(below[-1] + (ways[left - c] if c <= left else 0))
            rows.append(below)
        table.append(rows)
        ways = [below[-1] for below in rows]
    return table[::-1]


def plans_by_number(numbers: DataFrame, horizon: int, lower: int, upper: int, budget: int) -> DataFrame:
    """The feasible plans of the given numbers (column ``number``), counted from 0 in
    lexicographic order: number, contacts array<int>, n_contacts int. Only feasible plans have
    numbers, so none is made in vain."""
    budget = min(budget, horizon * upper)
    table = F.from_json(F.lit(json.dumps(_endings(horizon, lower, upper, budget))), "array<array<array<bigint>>>")

    def go_on(state: Column, period: Column) -> Column:
        below = F.get(F.get(table, period), state["left"])
        c = F.size(F.filter(F.slice(below, 1, upper - lower + 1), lambda x: x <= state["rest"])) - 1
        return F.struct((state["rest"] - F.get(below, c)).alias("rest"), (state["left"] - c - lower).alias("left"),
                        F.concat(state["contacts"], F.array(c + lower)).alias("contacts"))

    start = F.struct(F.col("number").cast("long").alias("rest"), F.lit(budget).alias("left"), F.array().cast("array<int>").alias("contacts"))
    periods = F.sequence(F.lit(0), F.lit(horizon - 1))
    return numbers.withColumn("plan", F.aggregate(periods, start, go_on)).select(
        "number", "plan.contacts", (F.lit(budget) - F.col("plan.left")).cast("int").alias("n_contacts"))


def candidate_plans(spark: SparkSession, horizon: int, lower: int, upper: int, budget: int,
                    limit: int | None = None, seed: int = 0) -> DataFrame:
    """Feasible plans: (contacts array<int>, n_contacts int).

    All of them, or with ``limit`` a seeded sample of that many: the plans' numbers are cut
    into ``limit`` equal stretches and one is drawn from each, so that no plan comes twice
    and each is as likely as any other. The first plan, with the fewest contacts, always
    stands for its stretch."""
    total = plan_count(horizon, lower, upper, budget)
    if total >= 2**63:
        raise ValueError("there are more feasible plans than can be numbered")
    if limit is None or limit >= total:
        numbers = spark.range(total).withColumnRenamed("id", "number")
    else:
        size, longer = divmod(total, max(1, limit))
        i = F.col("id")
        drawn = F.pmod(F.xxhash64(i, F.lit(seed)), F.lit(size) + (i < longer).cast("long"))
        numbers = spark.range(max(0, limit)).select((i * size + F.least(i, F.lit(longer)) + F.when(i > 0, drawn).otherwise(0)).alias("number"))
    return plans_by_number(numbers, horizon, lower, upper, budget).select("contacts", "n_contacts")


def planning_inputs(featured: DataFrame, coef: Coefficients, exposure_scale: FeatureScale, window: int,
                    horizon: int) -> DataFrame:
    """Per donor: ``a`` and ``b`` (log-odds = a + b x raw exposure) for each
    planned period, and ``e0``, the raw exposure of the last real row.

    ``featured`` is the scaled deployment window with model features and the
    unscaled exposure kept as ``raw_exposure``.
    """
    first = window - horizon
    a, b = coef.split_exposure()
    s = exposure_scale
    # scaled exposure = lo + (e - min) x slope, so the log-odds is linear in e.
    a_raw = a + b * F.lit(s.at(0.0))
    b_raw = b * F.lit(s.slope())
    planned = featured.filter(F.col("pos") >= first).select(
        "donor_id", "pos", a_raw.alias("a"), b_raw.alias("b"),
        F.when(F.col("pos") == first, F.col("raw_exposure")).alias("e0"))
    g = planned.groupBy("donor_id").agg(F.array_sort(F.collect_list(F.struct("pos", "a", "b"))).alias("_ab"),
                                        F.max("e0").alias("e0"))
    return g.select("donor_id", F.transform("_ab", lambda r: r["a"]).alias("a"),
                    F.transform("_ab", lambda r: r["b"]).alias("b"), "e0")


def _exposures(e0: Column, digits: list[Column], decay: float) -> list[Column]:
    """Exposure of each planned period in closed form: the last real row's
    exposure decays, and contact ``j`` (from the second planned period on)
    adds ``decay**(k - j)`` to period ``k``. Flat sums keep the expressions
    shallow, so whole-stage code generation keeps them in one compiled loop."""
    out = []
    for k in range(len(digits)):
        x = F.lit(float(decay) ** k) * e0
        for j in range(1, k + 1):
            x = x + F.lit(float(decay) ** (k - j)) * digits[j].cast("double")
        out.append(x)
    return out


def _probabilities(digits: list[Column], decay: float) -> list[Column]:
    """Probability of each planned period under the plan ``digits``, from the
    flat per-donor columns a0.., b0.. and e0."""
    exps = _exposures(F.col("e0"), digits, decay)
    return [sigmoid(F.col(f"a{k}") + F.col(f"b{k}") * x) for k, x in enumerate(exps)]


def _objectives(probs: list[Column]) -> tuple[Column, Column]:
    h = float(len(probs))
    mean = sum(probs[1:], probs[0]) / F.lit(h)
    sq = [p * p for p in probs]
    rms = F.sqrt(sum(sq[1:], sq[0]) / F.lit(h))
    return mean, rms


def _flat(inputs: DataFrame, horizon: int) -> DataFrame:
    return inputs.select("donor_id", "e0", *[F.col("a")[k].alias(f"a{k}") for k in range(horizon)],
                         *[F.col("b")[k].alias(f"b{k}") for k in range(horizon)])


# Numbers of one period that a task holds for a batch of donors.
BATCH_NUMBERS = 1_000_000


def _period_probabilities(batch: pa.RecordBatch, horizon: int, lower: int, upper: int, decay: float) -> Iterator[np.ndarray]:
    """For each planned period, a row per donor with the probability after every choice of contacts up to
    that period, in lexicographic order. The first period's contact changes nothing and is left out."""
    a, b = (np.stack(batch.column(n).to_numpy(zero_copy_only=False)).astype(np.float64) for n in ("a", "b"))
    e0 = batch.column("e0").to_numpy(zero_copy_only=False)[:, None]
    added = np.zeros(1)
    for k in range(horizon):
        if k:
            added = (decay * added[:, None] + np.arange(lower, upper + 1)).ravel()
        with np.errstate(over="ignore"):
            yield 1 / (1 + np.exp(-(a[:, k, None] + b[:, k, None] * (decay**k * e0 + added))))


def _objective_of_plans(batch: pa.RecordBatch, horizon: int, lower: int, upper: int, decay: float, objective: str) -> np.ndarray:
    """A row per donor with the objective of every plan whose first period holds the lower bound."""
    total = np.zeros((len(batch), 1))
    for k, p in enumerate(_period_probabilities(batch, horizon, lower, upper, decay)):
        total = (np.repeat(total, upper - lower + 1, axis=1) if k else total) + (p * p if objective == "rms" else p)
    return np.sqrt(total / horizon) if objective == "rms" else total / horizon


def _contacts_of_plans(horizon: int, lower: int, upper: int) -> np.ndarray:
    """The number of contacts of every plan whose first period holds the lower bound."""
    contacts = np.full(1, lower)
    for _ in range(horizon - 1):
        contacts = (contacts[:, None] + np.arange(lower, upper + 1)).ravel()
    return contacts


def _slices(batches: Iterator[pa.RecordBatch], plans: int) -> Iterator[pa.RecordBatch]:
    size = max(1, BATCH_NUMBERS // plans)
    for batch in batches:
        for i in range(0, len(batch), size):
            yield batch.slice(i, size)


def score_all_plans(inputs: DataFrame, horizon: int, lower: int, upper: int, budget: int, decay: float) -> DataFrame:
    """One row per donor and feasible plan: idx (lexicographic number),
    contacts, n_contacts, exposure and probs arrays, mean and rms."""
    base = upper - lower + 1
    plans = base ** (horizon - 1)

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, plans):
            periods = [pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), p.shape[1]).cast(pa.list_(pa.float64()))
                       for p in _period_probabilities(batch, horizon, lower, upper, decay)]
            yield pa.RecordBatch.from_arrays([batch.column("donor_id"), batch.column("e0"), *periods], ["donor_id", "e0", *(f"p{k}" for k in range(horizon))])

    kind = inputs.schema["donor_id"].dataType.simpleString()
    donors = inputs.select("donor_id", "a", "b", "e0").mapInArrow(
        tabulate, f"donor_id {kind}, e0 double, " + ", ".join(f"p{k} array<double>" for k in range(horizon)))
    rows = donors.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(base**horizon - 1).cast("long"))).alias("idx"))
    digits = _digits(F.col("idx"), horizon, lower, upper)
    total = sum(digits[1:], digits[0])
    # The plan's place among the choices up to each period, the first period left out.
    later = F.pmod(F.col("idx"), F.lit(plans))
    places = [F.floor(later / F.lit(float(base ** (horizon - 1 - k)))).cast("int") for k in range(horizon)]
    probs = [F.get(F.col(f"p{k}"), place) for k, place in enumerate(places)]
    mean, rms = _objectives([F.col("probs")[k] for k in range(horizon)])
    return (rows.filter(total <= budget)
            .select("donor_id", "idx", F.array(*digits).alias("contacts"), total.cast("int").alias("n_contacts"),
                    F.array(*_exposures(F.col("e0"), digits, decay)).alias("exposure"), F.array(*probs).alias("probs"))
            .select("*", mean.alias("mean"), rms.alias("rms")))


def best_plan_numbers(inputs: DataFrame, horizon: int, lower: int, upper: int, budget: int, decay: float,
                      objective: str) -> DataFrame:
    """(donor_id, idx): each donor's best feasible plan by ``objective``. Objectives equal to 12 decimal
    places go to fewer contacts, then to the smaller number."""
    if objective not in OBJECTIVES:
        raise ValueError(f"objective must be one of {OBJECTIVES}")
    # The first planned contact leaves exposure unchanged, so a plan with more
    # than the lower bound there ties with the same plan at the lower bound
    # and loses on contacts: the best plan always starts at the lower bound.
    plans = (upper - lower + 1) ** (horizon - 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contacts = _contacts_of_plans(horizon, lower, upper)
        order = np.argsort(contacts, kind="stable")
        order = order[contacts[order] <= budget]
        for batch in _slices(batches, plans) if len(order) else ():
            value = _objective_of_plans(batch, horizon, lower, upper, decay, objective)[:, order]
            yield pa.RecordBatch.from_arrays([batch.column("donor_id"), pa.array(order[np.round(value, 12).argmax(axis=1)])], ["donor_id", "idx"])

    kind = inputs.schema["donor_id"].dataType.simpleString()
    return inputs.select("donor_id", "a", "b", "e0").mapInArrow(search, f"donor_id {kind}, idx long")


def evaluate_plans(inputs: DataFrame, chosen: DataFrame, horizon: int, lower: int, upper: int,
                   decay: float) -> DataFrame:
    """Contacts, probabilities and objectives of one chosen plan per donor
    (``chosen``: donor_id, idx)."""
    j = _flat(inputs, horizon).join(chosen, "donor_id")
    digits = _digits(F.col("idx"), horizon, lower, upper)
    probs = _probabilities(digits, decay)
    mean, rms = _objectives(probs)
    return j.select("donor_id", "idx", F.array(*digits).alias("contacts"), F.array(*probs).alias("probs"),
                    mean.alias("mean"), rms.alias("rms"))


def evaluate_contacts(inputs: DataFrame, chosen: DataFrame, horizon: int, decay: float) -> DataFrame:
    """Probabilities and objectives of one plan per donor (``chosen``: donor_id, contacts)."""
    probs = _probabilities([F.col("contacts")[k] for k in range(horizon)], decay)
    mean, rms = _objectives(probs)
    return _flat(inputs, horizon).join(chosen, "donor_id").select(
        "donor_id", "contacts", F.array(*probs).alias("probs"), mean.alias("mean"), rms.alias("rms"))


def best_by_budget(inputs: DataFrame, horizon: int, decay: float, objective: str, largest: int) -> DataFrame:
    """(donor_id, budget, contacts, value): the number of contacts and the objective of each
    donor's best plan for every budget from 0 to ``largest``, with at most one contact a period.

    Every plan is scored once. The best plan of each number of contacts serves all budgets
    that allow it; objectives equal to 12 decimal places go to fewer contacts."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contacts = _contacts_of_plans(horizon, 0, 1)
        order = np.argsort(contacts, kind="stable")
        numbers, starts = np.unique(contacts[order], return_index=True)
        for batch in _slices(batches, len(order)):
            most = np.maximum.reduceat(_objective_of_plans(batch, horizon, 0, 1, decay, objective)[:, order], starts, axis=1)
            donors = batch.column("donor_id").take(pa.array(np.repeat(np.arange(len(batch)), len(numbers))))
            yield pa.RecordBatch.from_arrays([donors, pa.array(np.tile(numbers, len(batch)).astype(np.int32)), pa.array(most.ravel())], ["donor_id", "contacts", "value"])

    kind = inputs.schema["donor_id"].dataType.simpleString()
    most = inputs.select("donor_id", "a", "b", "e0").mapInArrow(search, f"donor_id {kind}, contacts int, value double")
    so_far = Window.partitionBy("donor_id").orderBy("contacts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(F.bround("value", 12).alias("rounded"), (-F.col("contacts")).alias("fewer"), "value")).over(so_far)
    # With one contact for each period but the first, larger budgets change nothing.
    budgets = F.when(F.col("contacts") < horizon - 1, F.array("contacts")).otherwise(F.sequence(F.col("contacts"), F.greatest("contacts", F.lit(largest))))
    return (most.withColumn("best", best).select("donor_id", F.explode(budgets).alias("budget"), (-F.col("best.fewer")).alias("contacts"), "best.value")
            .filter(F.col("budget") <= largest))


def best_plans(inputs: DataFrame, horizon: int, lower: int, upper: int, budget: int, decay: float,
               objective: str) -> DataFrame:
    """Per donor, the plan with the greatest objective; ties (to 12 decimal
    places) go to fewer contacts, then to the lexicographically smallest
    plan. (donor_id, contacts, value, mean, rms, probs)."""
    chosen = best_plan_numbers(inputs, horizon, lower, upper, budget, decay, objective)
    ev = evaluate_plans(inputs, chosen, horizon, lower, upper, decay)
    return ev.select("donor_id", "contacts", F.col(objective).alias("value"), "mean", "rms", "probs")


def default_plan(inputs: DataFrame, horizon: int, decay: float) -> DataFrame:
    """Per donor, the probabilities and objectives with no contacts at all."""
    probs = _probabilities([F.lit(0) for _ in range(horizon)], decay)
    mean, rms = _objectives(probs)
    return _flat(inputs, horizon).select("donor_id", F.array(*probs).alias("default_probs"),
                                         mean.alias("default_mean"), rms.alias("default_rms"))


def plan_uplift(best: DataFrame, default: DataFrame) -> DataFrame:
    """Best plan against no contacts: both objectives, their boosts and both
    probability lists."""
    j = best.join(default, "donor_id")
    return j.select(
        "donor_id", "contacts", "default_mean", F.col("mean").alias("optimized_mean"),
        (F.col("mean") - F.col("default_mean")).alias("mean_boost"), "default_rms",
        F.col("rms").alias("optimized_rms"), (F.col("rms") - F.col("default_rms")).alias("rms_boost"),
        "default_probs", F.col("probs").alias("optimized_probs"))


def search_cost(horizon: int, lower: int, upper: int) -> int:
    """Plans generated per donor by the exact search."""
    return int(math.pow(upper - lower + 1, horizon))


# Plan evaluations one search task handles: a few seconds of
# arithmetic, small enough that a lost task is cheap to redo.
PLANS_PER_TASK = 32_000_000


def spread_for_search(inputs: DataFrame, horizon: int, lower: int, upper: int,
                      plans_per_task: int = PLANS_PER_TASK) -> DataFrame:
    """Hash-partition the per-donor search inputs by donor into enough
    partitions that each task evaluates about ``plans_per_task`` plans.

    The inputs are a few numbers per donor, so by their bytes the whole table
    would fit one partition, and adaptive execution would coalesce it there;
    but each donor then expands into ``search_cost`` plans. An explicit
    partition count is kept as given.
    """
    donors = inputs.count()
    spark = inputs.sparkSession
    floor = spark.sparkContext.defaultParallelism
    work = donors * search_cost(horizon, lower, upper)
    n = max(floor, min(max(donors, 1), math.ceil(work / plans_per_task)))
    # Whole waves of tasks: a count just above the cores leaves most idle.
    n = math.ceil(n / floor) * floor
    return inputs.repartition(int(n), "donor_id")
