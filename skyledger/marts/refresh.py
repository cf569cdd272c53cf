"""Write the marts. Each job takes its run time as an argument, so any run can be repeated."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.marts import flyers, pairs
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir, materialize
from skyledger.sources.store import Store, write_table
from skyledger.vault.stored import Vault

DAILY_PAIR_MART = "pair_traffic_daily"


def with_created_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.selectExpr(f"{literals.timestamp_ntz(run_time)} AS created_at", "*")


def refresh_marts(vault: Vault, mart_store: Store, run_time: datetime) -> None:
    """Overwrite both marts in a single transaction, from the same vault snapshot."""
    builders = {
        flyers.MART_NAME: lambda: flyers.frequent_flyers(
            flyers.get_current_segments(vault.packed())
        ),
        pairs.MART: lambda: pairs.pair_traffic(vault.packed()),
    }

    def rebuild_mart(name: str) -> None:
        mart_store.replace(name, with_created_at(builders[name](), run_time))

    with mart_store.transaction():
        run_concurrently(
            vault.spark, [partial(rebuild_mart, name) for name in builders]
        )


def refresh_frequent_flyers(
    vault: Vault, mart_path: str, run_time: datetime
) -> DataFrame:
    """Overwrite the frequent flyer mart and return the written table."""
    df = flyers.frequent_flyers(flyers.get_current_segments(vault.packed()))
    return write_table(with_created_at(df, run_time), mart_path, flyers.MART_NAME)


def refresh_pair_traffic(
    vault: Vault, mart_path: str, run_time: datetime, by_day: bool = False
) -> DataFrame:
    """Overwrite the pair mart and return the written table.

    ``by_day`` partitions the table by ``flight_date``, which makes restatements cheap.
    """
    df = with_created_at(pairs.pair_traffic(vault.packed()), run_time)
    if by_day:
        df = df.repartition("flight_date")
    return write_table(df, mart_path, pairs.MART, "flight_date" if by_day else None)


def load_previous_day(vault: Vault, mart_path: str, run_time: datetime) -> DataFrame:
    """Overwrite the daily pair mart's partition for the day before the run; return the full mart."""
    day = literals.to_utc(run_time).date() - timedelta(days=1)
    mart_store = Store(vault.spark, mart_path)
    with ScratchDir(vault.spark) as scratch, mart_store.transaction():
        df = pairs.pair_traffic(vault, pairs.get_traffic_for_day(vault, day, scratch))
        mart_store.replace_partitions(
            DAILY_PAIR_MART, with_created_at(df, run_time), "flight_date", [day]
        )
    return mart_store[DAILY_PAIR_MART]


def restate_pair_traffic(
    vault: Vault, mart_path: str, run_time: datetime, cutoff_date: date
) -> DataFrame:
    """Overwrite partitions before ``cutoff_date`` that differ from the vault; return the deltas."""
    mart_store = Store(vault.spark, mart_path)
    is_published = f"flight_date < DATE '{cutoff_date}'"
    published = mart_store[pairs.MART].filter(is_published)
    recomputed = materialize(pairs.pair_traffic(vault).filter(is_published))
    negated = published.selectExpr(
        *pairs.MART_KEY, *(f"-{m} AS {m}" for m in pairs.MEASURES)
    )
    deltas = (
        recomputed.unionByName(negated)
        .groupBy(*pairs.MART_KEY)
        .agg(*(F.expr(f"sum({m}) AS {m}_delta") for m in pairs.MEASURES))
        .filter(" OR ".join(f"{m}_delta <> 0" for m in pairs.MEASURES))
    )
    changed_dates = [
        row.flight_date for row in deltas.select("flight_date").distinct().collect()
    ]
    if changed_dates:
        restated = recomputed.filter(
            literals.is_in_dates("flight_date", changed_dates)
        ).repartition("flight_date")
        with mart_store.transaction():
            mart_store.replace_partitions(
                pairs.MART,
                with_created_at(restated, run_time),
                "flight_date",
                changed_dates,
            )
    return deltas
