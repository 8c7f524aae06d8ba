"""epistar: a Spark warehouse for regional disease-surveillance feeds.

Raw yearly feeds (cases, suspects, treatment, outcomes, children, totals and
diseases per area) are cleaned, loaded into a star schema, summarised into
marts and checked for quality, all as Spark DataFrame plans.
"""

from .session import spark_session

__all__ = ["spark_session"]
