"""Backtest: forecast a past year as if it lay ahead, then compare the forecast
with the gifts that came.

Gifts after the earlier cut-off are removed before anything else, so the panel,
the exclusion of donors, the scalers and the model know nothing of them. Only the
appeals of the forecast year are taken as they were sent, since an organisation
decides on these itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decay import with_decayed_sum
from almoner.functions.periods import period_of, period_of_date, period_start
from almoner.operators import model as M
from almoner.operators import planning as PL
from almoner.operators.appeals import appeal_counts
from almoner.operators.gifts import considered_gifts
from almoner.plans.common import run_config, stage
from almoner.plans.training import prepare, scaled_deployment, train
from almoner.sources import tables


def month_quality(forecast: DataFrame) -> DataFrame:
    """Confusion counts and balanced accuracy of each forecast period."""
    likely, gave = F.col("probability") > 0.5, F.col("gave") == 1
    counts = forecast.groupBy("period").agg(
        F.count_if(gave & likely).alias("true_positives"), F.count_if(gave & ~likely).alias("false_negatives"),
        F.count_if(~gave & likely).alias("false_positives"), F.count_if(~gave & ~likely).alias("true_negatives"))
    found = F.try_divide("true_positives", F.col("true_positives") + F.col("false_negatives"))
    spared = F.try_divide("true_negatives", F.col("true_negatives") + F.col("false_positives"))
    return counts.withColumn("balanced_accuracy", (found + spared) / 2)


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 with its cut-off one year earlier: each plannable donor's probability of
    giving in each month of the following horizon, and whether a gift came.
    The quality of each month is written beside the run's staged tables."""
    cfg = run_config(spark, data_dir)
    cfg = cfg.replace(cut_off_date=cfg.cut_off_date.replace(year=cfg.cut_off_date.year - 1))
    step, gifts = cfg.time_step, tables.gifts(spark, data_dir)
    end = F.lit(cfg.history_end).cast("timestamp_ntz")
    run = prepare(spark, data_dir, cfg=cfg, gifts=gifts.filter(F.col("gift_ts").isNull() | (F.col("gift_ts") < end)),
                  source="gifts before the cut-off")
    fitted = train(spark, run)
    inputs = PL.planning_inputs(scaled_deployment(run), fitted.coef, run.scalers["exposure"], cfg.window_size, cfg.horizon)
    months = (inputs.select("donor_id", "e0", F.posexplode(F.arrays_zip("a", "b")).alias("k", "odds"))
              .select("donor_id", "e0", "k", "odds.a", "odds.b", (F.col("k") + period_of_date(cfg.history_end, step)).alias("p")))
    came = (considered_gifts(gifts).filter(F.col("gift_ts") >= end)
            .select("donor_id", period_of(F.col("gift_ts"), step).alias("p"), F.lit(1).alias("gave")).distinct())
    known = (months.join(appeal_counts(tables.appeals(spark, data_dir), step), ["donor_id", "p"], "left")
             .join(came, ["donor_id", "p"], "left")
             .withColumns({"contacts": F.coalesce("contacts", F.lit(0).cast("long")), "gave": F.coalesce("gave", F.lit(0))}))
    # The first month's exposure already holds its own contacts.
    later = F.when(F.col("k") > 0, F.col("contacts")).otherwise(0)
    known = with_decayed_sum(known, later, F.col("k"), cfg.decay_coefficient, "donor_id", "k", "added")
    exposure = F.col("e0") * F.pow(F.lit(cfg.decay_coefficient), F.col("k")) + F.col("added")
    forecast = known.select("donor_id", period_start(F.col("p"), step).alias("period"), "contacts",
                            M.sigmoid(F.col("a") + F.col("b") * exposure).alias("probability"), "gave")
    forecast = stage(forecast, run.folder, f"backtest-{fitted.tag}")
    stage(month_quality(forecast), run.folder, f"backtest_quality-{fitted.tag}")
    return forecast
