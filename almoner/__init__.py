"""almoner: donor response modelling and contact planning on Spark.

From a gift ledger and an appeal log, almoner builds a point-in-time panel of
each donor's recency, frequency, monetary value and decayed appeal exposure,
trains a giving-propensity model with Spark MLlib, and chooses for every donor
the contact schedule that most raises their predicted probability of giving
within a contact budget. Every step is a DataFrame job partitioned by donor.
"""

from almoner.config import RunConfig, load_run_config

__all__ = ["RunConfig", "load_run_config"]
