"""Streaming jobs that load the warehouse or consume its data."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.cluster import run_concurrently
from pricelake.operators.constraints import (
    FACT_RULES,
    Rule,
    violates_any,
    violated_rules,
)
from pricelake.operators.dimensions import DIMENSIONS
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.loading import with_keys
from pricelake.operators.outliers import filter_anomalies, compute_fact_quartiles
from pricelake.operators.star import with_commodity
from pricelake.operators.trends import aggregate_price_totals, compute_trend_from_totals
from pricelake.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PERCENT,
    PRICE,
    PROCESSED_PRICE_SCHEMA,
    RECENCY_COLUMNS,
    RULE_LIST_TYPE,
    STRING,
    extend_schema,
    struct,
)
from pricelake.sources.warehouse import Warehouse
from pricelake.streaming.job import StreamJob

_TREND_SCHEMA = struct(
    commodity_code=STRING,
    month_ref=DATE,
    avg_price=PRICE,
    prev_month_avg_price=PRICE,
    mom_pct_change=PERCENT,
)
_ALERT_SCHEMA = struct(
    entry_id=LONG, commodity_id=LONG, price_value=DOUBLE, anomaly_type=STRING
)
_QUARANTINE_SCHEMA = extend_schema(PROCESSED_PRICE_SCHEMA, broken_rules=RULE_LIST_TYPE)
_ROW_RULES = [
    *(
        Rule("UNKNOWN_CODE", dim.code_column, f"{dim.id_column} IS NULL")
        for dim in DIMENSIONS
    ),
    *(rule for rule in FACT_RULES if rule.column in PROCESSED_PRICE_SCHEMA.names),
]


class FactUpsertJob(StreamJob):
    """Upserts incoming processed rows into the warehouse, each under its own region.

    Every fact stores its run and ordinal and is only replaced by a newer row, so stale and
    duplicate rows have no effect. Invalid rows are quarantined individually.
    """

    def start(self, prices: DataFrame, warehouse: Warehouse) -> Self:
        """Start consuming a stream of ``processed_prices`` rows."""
        return self._for_each_batch(prices, lambda batch: self._merge(batch, warehouse))

    def _merge(self, batch: DataFrame, warehouse: Warehouse) -> None:
        rows = with_keys(batch, *warehouse.dimensions())
        is_invalid = violates_any(_ROW_RULES)
        invalid = rows.filter(is_invalid).withColumn(
            "broken_rules", violated_rules(_ROW_RULES)
        )
        valid = rows.filter(~is_invalid)
        with warehouse.new_version() as version:
            run_concurrently(
                self.spark,
                lambda: warehouse.upsert_facts(
                    version, valid, RECENCY_COLUMNS, only_newer=True
                ),
                lambda: self.tables.publish(
                    quarantine=invalid.select(*_QUARANTINE_SCHEMA.names)
                ),
            )

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with the rules they violate."""
        return self.tables.appended("quarantine", _QUARANTINE_SCHEMA).distinct()


class MonthlyTrendJob(StreamJob):
    """Maintains the monthly price trend. Its state is one total per commodity and month."""

    def start(self, facts: DataFrame, commodities: DataFrame) -> Self:
        """Follow a stream of ``fact_price_monthly`` rows."""

        def publish_trend(totals: DataFrame) -> None:
            trend = compute_trend_from_totals(
                with_commodity(totals, commodities), ["commodity_code"]
            )
            self.tables.publish(trend=trend.drop("obs_count"))

        return self._for_each_batch(
            aggregate_price_totals(facts), publish_trend, "complete"
        )

    def trend(self) -> DataFrame:
        """Return the latest published trend."""
        return self.tables.latest("trend", _TREND_SCHEMA)


class AnomalyAlertJob(StreamJob):
    """Emits an alert for each incoming price that is anomalous relative to historical prices."""

    def start(self, staged_facts: DataFrame, facts: DataFrame) -> Self:
        """Start consuming ``staged_facts`` rows, with IQR bounds fixed from ``facts`` at start."""
        quartiles = compute_fact_quartiles(facts, ["commodity_id"]).select(
            "commodity_id", "q1", "q3"
        )
        with_quartiles = staged_facts.join(
            broadcast_if_small(quartiles), "commodity_id", "left"
        )
        alerts = filter_anomalies(with_quartiles, col("price_value"))
        return self._append_to_files("alerts", alerts.select(*_ALERT_SCHEMA.names))

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._read_files("alerts", _ALERT_SCHEMA)
