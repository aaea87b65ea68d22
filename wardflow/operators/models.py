"""Running user-supplied models over table rows as distributed batch jobs.

A model is given as a `ModelSpec`: a name and a factory that builds the model. The factory runs at most once per Python
worker process (the loaded model is kept in a per-process cache and Spark reuses workers), never once per row. Models
take whole tables of rows or one row at a time. Either way a row that fails becomes a row with its error, and never
fails the job or the rows beside it.

Replies must be stored before any later stage reads them: a model call is not repeatable, so a plan that ran it again
(a second action, a retried stage) would call the model again. The jobs write each model's output table and read it
back; a journal (`wardflow.plans.journal`) also keeps the replies of a run that stops halfway.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_CALL = 256  # rows that a model which takes tables gets at once, at most

_LOADED: dict[tuple[str, bytes], object] = {}


@dataclass(frozen=True)
class ModelSpec:
    """A named model factory plus its call settings (passed to the model as keywords).

    The factory builds a callable. With `takes_tables` it gets a pandas table of inputs and returns one result per row,
    in order, or raises for the whole table; otherwise it gets one row's inputs as arguments.
    """

    name: str
    factory: Callable[[], Callable]
    settings: dict = field(default_factory=dict)
    takes_tables: bool = False

    def load(self) -> Callable:
        """This worker's model; another factory or other settings under the same name load anew."""
        key = (self.name, cloudpickle.dumps((self.factory, self.settings)))
        model = _LOADED.get(key)
        if model is None:
            model = self.factory()
            _LOADED[key] = model
        return model


class RateLimit:
    """Spacing of calls inside one task so all tasks together stay under `per_second`.

    `tasks` is the number of tasks calling at once; each task waits
    tasks / per_second seconds between its calls.
    """

    def __init__(self, per_second: float | None, tasks: int):
        self.gap = (tasks / per_second) if per_second else 0.0
        self.last = 0.0

    def wait(self) -> None:
        if self.gap <= 0:
            return
        now = time.monotonic()
        delay = self.last + self.gap - now
        if delay > 0:
            time.sleep(delay)
        self.last = time.monotonic()


def _message(exc: BaseException) -> str:
    return str(exc) or type(exc).__name__


def answers(ask: Callable[[pd.DataFrame], list], table: pd.DataFrame) -> list[tuple[object, str | None]]:
    """(result, None) or (None, message) for each row of a table, from a model that takes whole tables.

    A table that fails is halved until the rows that fail stand alone, so few failures cost few extra calls.
    """
    try:
        results = list(ask(table))
        if len(results) != len(table):
            raise ValueError(f"{len(results)} results for {len(table)} rows")
        return [(r, None) for r in results]
    except Exception as exc:
        if len(table) <= 1:
            return [(None, _message(exc))] * len(table)
        half = len(table) // 2
        return answers(ask, table.iloc[:half]) + answers(ask, table.iloc[half:])


def call_model(rows: DataFrame, spec: ModelSpec, inputs: list[str], result: str,
               read: Callable[[object], tuple] = lambda r: (r,), per_second: float | None = None,
               tasks: int | None = None) -> DataFrame:
    """`rows` with the column `reply`: the fields of `result` and an error text, null for rows that the model answered.

    `inputs` are the columns that the model gets, null as None; the others never leave Spark. `read` turns a model's
    result into the values of `result`; if it raises, the row counts as failed. With `tasks`, rows are spread over so
    many tasks, which share the request rate `per_second`; a rate without `tasks` is kept by a single task.
    """
    if per_second and tasks is None:
        tasks = 1
    schema = T.StructType([*T._parse_datatype_string(result).fields, T.StructField("error", T.StringType())])
    blank = (None,) * (len(schema) - 1)

    def guarded(use: Callable, *args) -> tuple[object, str | None]:
        try:
            return use(*args), None
        except Exception as exc:
            return None, _message(exc)

    @F.pandas_udf(schema)
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, limiter = spec.load(), RateLimit(per_second, tasks or 1)

        def for_table(table: pd.DataFrame) -> list:
            limiter.wait()
            return model(table, **spec.settings)

        def for_row(*values) -> object:
            limiter.wait()
            return model(*values, **spec.settings)

        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            found: list[tuple[object, str | None]] = []
            for at in range(0, len(batch), ROWS_PER_CALL):
                table = batch.iloc[at:at + ROWS_PER_CALL].reset_index(drop=True)
                if spec.takes_tables:
                    found += answers(for_table, table)
                else:
                    found += [guarded(for_row, *values) for values in zip(*(table[c] for c in inputs))]
            out = []
            for value, error in found:
                fields, wrong = (None, error) if error is not None else guarded(read, value)
                out.append((*(blank if wrong is not None else fields), wrong))
            yield pd.DataFrame(out, columns=schema.names, dtype=object)

    spread = rows.repartition(tasks) if tasks else rows
    # Not deterministic, so that the optimizer never copies the call.
    return spread.withColumn("reply", ask.asNondeterministic()(F.struct(*inputs)))
