"""Load pipelines: the dimension run, the three daily fact loads and backfills.

Every load writes its outcome to the run log.  A failing fact load writes a
lasting ``FAILED`` row and raises its error again with a prefix naming the
load.  Row counts come from ``DataFrame.observe`` on the write itself, so
counting costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, date_key_of
from ledgerloom.operators import scd2
from ledgerloom.plans import customers, dimensions, facts
from ledgerloom.sources.tables import Sources
from ledgerloom.sources.warehouse import DIMENSION_LOAD, Warehouse, new_run_id, now_utc

PAYMENTS_PROCESS = "fact_payments_daily_load"
LOANS_PROCESS = "fact_loans_daily_load"
BALANCE_PROCESS = "fact_account_balance_daily_load"

SIZE_SCHEMA = "table_name string, total_rows bigint, open_rows bigint"


class LoadError(RuntimeError):
    """A load failed; its FAILED row is already in the run log."""


@dataclass
class DimensionRun:
    run_id: str
    sizes: dict[str, tuple[int, int]]


def load_dimensions(sources: Sources, warehouse: Warehouse, load_date,
                    tables=dimensions.SOURCED_DIMENSIONS, with_calendar: bool = True,
                    skip_repeated_closed: bool = False, close_on_end_date: bool = False,
                    consistent_code_ids: bool = False,
                    parallel_writes: int = 4) -> DimensionRun:
    """Load the calendar and the history dimensions for ``load_date`` as one run.

    Logs ``START``, quarantines customer rows with a bad KYC date, merges every
    dimension into its history from the newest committed run that wrote it,
    writes all of them under a new run id and logs ``END`` last; until then
    readers keep seeing the previous run.  A failure logs ``FAILED`` instead.

    Options: ``skip_repeated_closed`` stops rows that arrive already closed
    from being inserted again on every run; ``close_on_end_date`` makes a new
    end date (termination, deactivation, closing) alone close the open
    version, by tracking ``valid_until`` too; ``consistent_code_ids`` gives the
    customer type and risk dimensions the ids the customer rows use.
    """
    d = as_date(load_date)
    run_id = new_run_id()
    warehouse.log(DIMENSION_LOAD, "START", 0, "START", f"Started load for {d.isoformat()}",
                  run_id=run_id, execution_date=_midnight(d), created_at=now_utc())

    def write(inputs: dimensions.LoadInputs, name: str) -> tuple[int, int]:
        if name == "dim_date":
            return warehouse.write_dim("dim_date", dimensions.dim_date(sources.spark), run_id,
                                       open_col=None)
        spec = dimensions.DIMENSIONS_BY_NAME[name]
        staged = spec.stage(inputs)
        history = warehouse.read_dim(name)
        if history is not None and skip_repeated_closed:
            staged = _drop_repeated_closed(staged, history)
        tracked = spec.tracked
        if close_on_end_date and name in dimensions.END_DATED:
            tracked = (*tracked, scd2.VALID_UNTIL)
        merged = scd2.scd2_merge(history, staged, spec.keys, tracked, d)
        return warehouse.write_dim(name, merged, run_id)

    names = (["dim_date"] if with_calendar else []) + list(tables)
    try:
        inputs = dimensions.load_inputs(sources, d, consistent_code_ids)
        warehouse.write_quarantine(
            "crm_customers", customers.quarantine_rows(inputs.customer_source), run_id)
        # The tables are independent, and most are small: writing several at once
        # keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(names)))) as pool:
            sizes = dict(zip(names, pool.map(partial(write, inputs), names)))
    except Exception as exc:
        message = _first_line(exc)
        warehouse.log(DIMENSION_LOAD, "FAILED", 0, message, f"Failed load for {d.isoformat()}",
                      run_id=run_id, execution_date=_midnight(d), created_at=now_utc())
        raise LoadError(f"Dimension load failed: {message}") from exc
    warehouse.log(DIMENSION_LOAD, "END", 0, "END", f"Ended load for {d.isoformat()}",
                  run_id=run_id, execution_date=_midnight(d), created_at=now_utc())
    return DimensionRun(run_id, sizes)


def _drop_repeated_closed(staged: DataFrame, history: DataFrame) -> DataFrame:
    closed = staged.where(~(F.col(scd2.VALID_UNTIL) == F.lit(dt.date(9999, 12, 31))))
    still_open = staged.where(F.col(scd2.VALID_UNTIL) == F.lit(dt.date(9999, 12, 31)))
    cols = [c for c in staged.columns if c != scd2.VALID_FROM]
    known = history.select(*(F.col(c).alias(f"_known_{c}") for c in cols))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in cols])
    fresh = closed.join(known, same, "left_anti")
    return still_open.unionByName(fresh.select(*staged.columns))


def dimension_sizes(spark: SparkSession, run: DimensionRun) -> DataFrame:
    """One row per written table: rows after the run and rows still open."""
    data = [(name, total, open_) for name, (total, open_) in run.sizes.items()]
    return spark.createDataFrame(data, SIZE_SCHEMA)


def _first_line(exc: Exception) -> str:
    return str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def _audited(warehouse: Warehouse, process: str, prefix: str, run_id: str, action,
             success_details=None, failure_details=None, execution_date=None):
    """Run ``action`` (returning a row count); log SUCCESS or a lasting FAILED row."""
    try:
        count = action()
    except Exception as exc:  # the run log records every failure before re-raising
        message = _first_line(exc)
        warehouse.log(process, "FAILED", 0, message, failure_details, run_id=run_id,
                      execution_date=execution_date)
        raise LoadError(f"{prefix}: {message}") from exc
    details = success_details(count) if callable(success_details) else success_details
    warehouse.log(process, "SUCCESS", count, None, details, run_id=run_id,
                  execution_date=execution_date)
    return count


def load_fact_payments(sources: Sources, warehouse: Warehouse, p_date,
                       mode: str = "append", run_id: str | None = None) -> int:
    """Load one business day of completed payments.

    ``mode="append"`` adds the rows as they are, so running a day twice
    doubles it; ``mode="replace"`` replaces that day's partition (an empty
    day removes the old rows).  Returns the number of rows written.
    """
    d = as_date(p_date)
    run_id = run_id or new_run_id()
    def action():
        rows = facts.fact_payments(sources.payments, sources.partner_banks, d)
        if mode == "replace":
            return warehouse.replace_fact_day("fact_payments", rows, date_key_of(d))
        if mode != "append":
            raise ValueError(f"unknown mode {mode!r}")
        return warehouse.append_fact("fact_payments", rows)
    return _audited(warehouse, PAYMENTS_PROCESS, "Payment fact load failed", run_id, action)


def load_fact_loans(sources: Sources, warehouse: Warehouse, p_date,
                    run_id: str | None = None) -> int:
    """Append today's state of every loan that has an account, stamped with ``p_date``."""
    d = as_date(p_date)
    run_id = run_id or new_run_id()
    label = (d - dt.timedelta(days=1)).isoformat()

    def action():
        rows = facts.fact_loans(sources.loans, sources.bank_accounts, d)
        return warehouse.append_fact("fact_loans", rows)
    return _audited(warehouse, LOANS_PROCESS, "Loan fact load failed", run_id, action,
                    success_details=f"Loaded loan facts for {label}",
                    failure_details=f"Failed loading loan facts for {label}")


def load_fact_account_balance(sources: Sources, warehouse: Warehouse, p_date,
                              run_id: str | None = None) -> int:
    """Replace one day's balance snapshot; a day without open accounts fails before the write."""
    d = as_date(p_date)
    run_id = run_id or new_run_id()
    def action():
        if facts.open_on(sources.bank_accounts, d).isEmpty():
            raise LoadError(f"No account balance data found for date: {d.isoformat()}")
        rows = facts.fact_account_balance(sources.bank_accounts, sources.loans, sources.deposits,
                                          sources.account_types, d)
        return warehouse.replace_fact_days("fact_account_balance", rows)
    return _audited(warehouse, BALANCE_PROCESS, "Account balance load failed", run_id, action,
                    success_details=lambda n: (f"Loaded account balances for {d.isoformat()}"
                                               f" | Accounts: {n}"),
                    failure_details=f"Failed loading account balances for {d.isoformat()}",
                    execution_date=_midnight(d))


def daily_warehouse_run(sources: Sources, warehouse: Warehouse, business_date) -> str:
    """One business day: dimensions (committed first), then the three fact loads.

    A failed step stops the later steps; each fact load logs its own outcome.
    Returns the run id shared by the day's log rows.
    """
    d = as_date(business_date)
    run = load_dimensions(sources, warehouse, d)
    load_fact_payments(sources, warehouse, d, run_id=run.run_id)
    load_fact_loans(sources, warehouse, d, run_id=run.run_id)
    load_fact_account_balance(sources, warehouse, d, run_id=run.run_id)
    return run.run_id


def _day_counts(rows: DataFrame, first: dt.date, last: dt.date) -> dict[dt.date, int]:
    """Rows per day of a date-key partitioned frame, with 0 for days without rows."""
    counted = {r["date_id"]: r["n"] for r in rows.groupBy("date_id")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    out = {}
    day = first
    while day <= last:
        out[day] = int(counted.get(date_key_of(day), 0))
        day += dt.timedelta(days=1)
    return out


def backfill_fact_payments(sources: Sources, warehouse: Warehouse, first_day, last_day,
                           run_id: str | None = None) -> dict[dt.date, int]:
    """Load every day of a range in one job, replacing the days already there.

    One write covers the whole range (dynamic partition overwrite), and the
    log gets one row per day, 0 records for days without payments.
    """
    first, last = as_date(first_day), as_date(last_day)
    run_id = run_id or new_run_id()
    rows = facts.fact_payments(sources.payments, sources.partner_banks, first, last)
    return _backfill_payment_days(warehouse, rows, _days(first, last), run_id)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _backfill_payment_days(warehouse, rows, days, run_id):
    first, last = days[0], days[-1]
    try:
        stale = _loaded_days(warehouse, "fact_payments", days)
        if stale:       # days of an earlier load that have no payments any more lose their rows
            stale -= {r["date_id"] for r in rows.select("date_id").distinct().collect()}
        warehouse.replace_fact_days("fact_payments", rows)
        for date_id in sorted(stale):
            warehouse.replace_fact_day("fact_payments", rows.limit(0), date_id)
    except Exception as exc:
        message = _first_line(exc)
        warehouse.log(PAYMENTS_PROCESS, "FAILED", 0, message, run_id=run_id)
        raise LoadError(f"Payment fact load failed: {message}") from exc
    written = _read_days(warehouse, "fact_payments", first, last)
    counts = {day: n for day, n in _day_counts(written, first, last).items() if day in set(days)}
    warehouse.log_rows([{"process_name": PAYMENTS_PROCESS, "execution_date": _midnight(day),
                         "records_processed": n, "status": "SUCCESS", "error_message": None,
                         "details": f"Loaded payment facts for {day.isoformat()}",
                         "created_at": now_utc(), "run_id": run_id}
                        for day, n in counts.items()])
    return counts


def _read_days(warehouse: Warehouse, table: str, first: dt.date, last: dt.date) -> DataFrame:
    return (warehouse.read_fact(table, facts.FACT_SCHEMAS[table])
            .where(F.col("date_id").between(date_key_of(first), date_key_of(last))))


def _loaded_days(warehouse: Warehouse, table: str, days: list[dt.date]) -> set[int]:
    """Date keys of those days that the table already holds rows for."""
    if not warehouse.exists(warehouse.fact_path(table)):
        return set()
    rows = _read_days(warehouse, table, days[0], days[-1]).select("date_id").distinct().collect()
    return {r["date_id"] for r in rows} & {date_key_of(day) for day in days}


def backfill_account_balances(sources: Sources, warehouse: Warehouse, first_day, last_day,
                              run_id: str | None = None) -> dict[dt.date, int]:
    """Balance snapshots for every day of a range in one job, each day replaced.

    Days without any open account fail the job, naming the dates; the other
    days are written and logged.
    """
    first, last = as_date(first_day), as_date(last_day)
    run_id = run_id or new_run_id()
    rows = facts.fact_account_balance(sources.bank_accounts, sources.loans, sources.deposits,
                                      sources.account_types, first, last)
    try:
        filled = {r["date_id"] for r in facts.days_with_open_accounts(
            sources.bank_accounts, first, last).collect()}
        warehouse.replace_fact_days("fact_account_balance", rows)
    except Exception as exc:
        message = _first_line(exc)
        warehouse.log(BALANCE_PROCESS, "FAILED", 0, message, run_id=run_id)
        raise LoadError(f"Account balance load failed: {message}") from exc
    # a day that is empty now fails, even if an earlier load left rows for it
    counts = {day: n if date_key_of(day) in filled else 0 for day, n in _day_counts(
        _read_days(warehouse, "fact_account_balance", first, last), first, last).items()}
    warehouse.log_rows([
        {"process_name": BALANCE_PROCESS, "execution_date": _midnight(day),
         "records_processed": n, "status": "SUCCESS" if n else "FAILED",
         "error_message": None if n else f"No account balance data found for date: {day}",
         "details": (f"Loaded account balances for {day.isoformat()} | Accounts: {n}" if n
                     else f"Failed loading account balances for {day.isoformat()}"),
         "created_at": now_utc(), "run_id": run_id}
        for day, n in counts.items()])
    empty = [day.isoformat() for day, n in counts.items() if n == 0]
    if empty:
        raise LoadError("Account balance load failed: No account balance data found for date: "
                        + ", ".join(empty))
    return counts


class StopRequested(RuntimeError):
    """Raised to stop a resumable job part way (used to exercise restarts)."""


def resumable_backfill_fact_payments(sources: Sources, warehouse: Warehouse, first_day,
                                     last_day, job: str = "backfill_fact_payments",
                                     days_per_chunk: int = 31,
                                     stop_after_chunks: int | None = None) -> dict:
    """A payment backfill that can stop anywhere and resume where it left off.

    The range is cut into chunks of days.  Each chunk is one dynamic
    partition overwrite; after it commits, its days are recorded in the job's
    progress table.  A restart skips recorded days and reloads the rest, so
    a chunk interrupted mid-write is simply replaced.
    """
    first, last = as_date(first_day), as_date(last_day)
    done = warehouse.finished_days(job)
    pending = []
    day = first
    while day <= last:
        if day not in done:
            pending.append(day)
        day += dt.timedelta(days=1)
    chunks = [pending[i:i + days_per_chunk] for i in range(0, len(pending), days_per_chunk)]
    run_id = new_run_id()
    loaded = {}
    for n, chunk in enumerate(chunks):
        if stop_after_chunks is not None and n >= stop_after_chunks:
            raise StopRequested(f"stopped after {n} chunks")
        lo, hi = chunk[0], chunk[-1]
        rows = facts.fact_payments(sources.payments, sources.partner_banks, lo, hi)
        if len(chunk) < (hi - lo).days + 1:
            # finished days inside the chunk's span stay as they are
            rows = rows.where(F.col("date_id").isin([date_key_of(x) for x in chunk]))
        chunk_counts = _backfill_payment_days(warehouse, rows, chunk, run_id)
        warehouse.mark_finished(job, chunk_counts, run_id)
        loaded.update(chunk_counts)
    return loaded


def fact_rows_between(warehouse: Warehouse, table: str, first_day, last_day,
                      columns) -> DataFrame:
    """Fact rows of a date range (partition-pruned), in the fact's column order."""
    return _read_days(warehouse, table, as_date(first_day), as_date(last_day)).select(*columns)


__all__ = ["load_dimensions", "dimension_sizes", "load_fact_payments", "load_fact_loans",
           "load_fact_account_balance", "daily_warehouse_run", "backfill_fact_payments",
           "backfill_account_balances", "resumable_backfill_fact_payments",
           "fact_rows_between", "LoadError", "StopRequested"]
