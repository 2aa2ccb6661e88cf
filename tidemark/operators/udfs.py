"""Ways for users to bring their own logic, each on Spark's vectorised paths.

* :func:`map_values` -- a scalar mapping over columns, as an Arrow-batched
  ``pandas_udf`` (one call per batch, not per row);
* :class:`IdIs` -- a reusable predicate object with a constructor parameter,
  compiled to a native column expression;
* :func:`flat_map` -- zero or more output rows per input row, per Arrow batch;
* :func:`map_with_lifecycle` -- a mapping with ``open``/``close`` once per task
  and access to the task's partition index;
* :func:`fold_by_key` -- a user fold ``f(acc, row) -> acc`` in arrival order,
  emitting the running result per row; hot keys are split into chunks whose
  folds are combined, which requires ``f`` to be associative;
* :func:`aggregate_by_key` -- accumulator ``create/add/merge/result`` with
  partial accumulators built per task before the shuffle;
* :func:`apply_per_window` -- a pandas function over all rows of each window.

The functions passed in run inside Python workers: they must be importable
there or be self-contained closures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import INTERNAL, chunk_ordered

KEYS_HELD = 100_000  # accumulators a task holds before it passes them on


def map_values(fn: Callable, return_type: T.DataType | str, *cols: str | Column) -> Column:
    """Column of ``fn(*series) -> series`` applied batch by batch via Arrow."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*[F.col(c) if isinstance(c, str) else c for c in cols])


@dataclass(frozen=True)
class IdIs:
    """Reusable predicate: the row's ``column`` equals ``value`` exactly.

    Calling it gives a native column expression, so the filter is pushed into
    the Parquet scan like any other.
    """

    value: str
    column: str = "id"

    def __call__(self) -> Column:
        return F.col(self.column) == F.lit(self.value)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self())


def flat_map(df: DataFrame, fn: Callable, schema: T.StructType | str) -> DataFrame:
    """``fn(pandas.DataFrame) -> pandas.DataFrame`` per batch; any number of rows out."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def map_with_lifecycle(df: DataFrame, open_fn: Callable[[int], object],
                       map_fn: Callable, close_fn: Callable[[object], None],
                       schema: T.StructType | str) -> DataFrame:
    """``map_fn(resource, pdf, task)`` per batch, bracketed by ``open``/``close`` per task.

    ``open_fn(task)`` runs once when a task starts, before its first batch,
    and ``close_fn(resource)`` once when the task ends, even on failure.
    ``task`` is the index of the Spark partition the task processes.
    """
    def run(batches: Iterator):
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        resource = open_fn(task)
        try:
            for pdf in batches:
                yield map_fn(resource, pdf, task)
        finally:
            close_fn(resource)
    return df.mapInPandas(run, schema)


def fold_by_key(df: DataFrame, key: str, fn: Callable, state_fields: Sequence[str],
                schema: T.StructType, *, keep: Sequence[str] = ("seq",),
                order: Sequence[str] = ("arrival_time", "seq"),
                dedupe_on: str | None = "seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Running fold of each key's rows in ``order``; one output row per input row.

    ``fn(acc, row) -> acc`` takes and returns dicts over ``state_fields``; the
    first row of a key is its initial accumulator.  Output rows hold ``keep``
    and the accumulator fields (``schema`` describes them all).  When a hot
    key is split into chunks, each chunk is folded on its own and started from
    the fold of the earlier chunks' totals, which equals the sequential fold
    only if ``fn`` is associative.  Python holds one Arrow batch at a time.
    """
    ch = chunk_ordered(df, [key], order, dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    names = [f"{INTERNAL}o{i}" for i in range(len(ch.order))]
    carried = f"{INTERNAL}carried"
    d = ch.df.select(*ch.part, *[c.alias(n) for c, n in zip(ch.order, names)], *{*keep, *state_fields},
                     F.lit(False).alias(carried))
    fields, keep_cols, part = list(state_fields), list(keep), list(ch.part)

    def folded(batches):
        """Each batch with the place and the accumulator of every row."""
        here, acc = None, None
        for pdf in batches:
            places, accs = list(zip(*(pdf[c].tolist() for c in part))), []
            for place, row in zip(places, pdf[fields].to_dict("records")):
                acc = fn(acc, row) if place == here else row
                here = place
                accs.append(acc)
            yield pdf, places, accs

    if ch.split:
        # The fold of a key's earlier chunks comes first in a chunk, like a row.
        totals_schema = T.StructType([d.schema[c] for c in [*part, *fields]])

        def totals(batches):
            import pandas as pd
            last = None
            for _, places, accs in folded(batches):
                done = []
                for place, acc in zip(places, accs):
                    if last and place != last[0]:
                        done.append(last)
                    last = place, acc
                yield pd.DataFrame([(*p, *(a[c] for c in fields)) for p, a in done], columns=[*part, *fields])
            if last:
                yield pd.DataFrame([(*last[0], *(last[1][c] for c in fields))], columns=[*part, *fields])

        def earlier(pdf):
            import pandas as pd
            acc, rows = None, []
            for rec in pdf.sort_values(f"{INTERNAL}chunk").to_dict("records"):
                if acc is not None:
                    rows.append({**{c: rec[c] for c in part}, **{c: acc[c] for c in fields}})
                total = {c: rec[c] for c in fields}
                acc = total if acc is None else fn(acc, total)
            return pd.DataFrame(rows, columns=[*part, *fields])

        hot = ch.df.where(f"{INTERNAL}hot").select(*part, *[c.alias(n) for c, n in zip(ch.order, names)], *fields)
        starts = (hot.sortWithinPartitions(*part, *names).mapInPandas(totals, totals_schema)
                  .groupBy(*ch.keys).applyInPandas(earlier, totals_schema))
        d = d.unionByName(starts.withColumn(carried, F.lit(True)), allowMissingColumns=True).repartition(*part)

    def run(batches):
        import pandas as pd
        for pdf, _, accs in folded(batches):
            res = pdf[keep_cols].copy()
            states = pd.DataFrame(accs, columns=fields)
            for c in fields:
                res[c] = states[c].values
            yield res.loc[~pdf[carried].astype(bool), [f.name for f in schema.fields]]

    return d.sortWithinPartitions(*part, F.col(carried).desc(), *names).mapInPandas(run, schema)


def aggregate_by_key(df: DataFrame, key: str, create: Callable[[], tuple],
                     add: Callable[[tuple, dict], tuple], merge: Callable[[tuple, tuple], tuple],
                     result: Callable[[tuple], tuple], acc_schema: T.StructType,
                     result_schema: T.StructType, *, columns: Sequence[str]) -> DataFrame:
    """Aggregate with a user accumulator.

    Every task folds its rows into one accumulator per key (``create``,
    ``add``) and passes them on whenever it holds ``KEYS_HELD`` keys; only
    those partial accumulators are shuffled, then merged per
    key (``merge``) and turned into the result (``result``).  Accumulators
    are tuples laid out as ``acc_schema``; the result row is ``key`` followed
    by the fields of ``result_schema``.
    """
    key_field = df.schema[key]
    partial_schema = T.StructType([key_field] + list(acc_schema.fields))
    cols = list(columns)
    keys_held = KEYS_HELD
    partial_names = [f.name for f in partial_schema.fields]

    def partials(batches):
        import pandas as pd
        accs = {}
        for pdf in batches:
            for rec in pdf[[key, *cols]].to_dict("records"):
                k = rec[key]
                k = None if k is not None and k != k else k
                acc = accs.get(k)
                accs[k] = add(create() if acc is None else acc, rec)
            if len(accs) >= keys_held:
                yield pd.DataFrame([(k, *a) for k, a in accs.items()], columns=partial_names)
                accs = {}
        yield pd.DataFrame([(k, *a) for k, a in accs.items()], columns=partial_names)

    part = df.select(key, *cols).mapInPandas(partials, partial_schema)
    out_schema = T.StructType([key_field] + list(result_schema.fields))
    acc_names = [f.name for f in acc_schema.fields]

    def finish(pdf):
        import pandas as pd
        acc = None
        for rec in pdf[acc_names].itertuples(index=False):
            acc = tuple(rec) if acc is None else merge(acc, tuple(rec))
        return pd.DataFrame([(pdf[key].iloc[0], *result(acc))], columns=[f.name for f in out_schema.fields])

    return part.groupBy(key).applyInPandas(finish, out_schema)


def apply_per_group(df: DataFrame, group: Sequence[str], fn: Callable,
                    schema: T.StructType | str, *, whole_groups: bool = False) -> DataFrame:
    """``fn(pandas.DataFrame)`` over all rows of each group.

    ``fn`` returns a ``pandas.DataFrame`` of output rows, or a ``dict`` for a
    single output row.  Rows are laid out by ``group`` and sorted inside
    each partition, then one ``mapInPandas`` pass cuts the Arrow batches at
    group boundaries (a group over several batches is joined once, at its end).  This
    costs one Python call per group instead of one Arrow round trip per
    group, which matters when groups are small and many.

    With ``whole_groups=True`` ``fn`` is called once per batch with several
    complete groups at a time (never part of one), so it can use a
    vectorised ``groupby`` instead of a Python call per group.
    """
    cols = list(group)
    # A fixed partition count: adaptive coalescing would otherwise pack a
    # small input into one partition, i.e. one Python worker.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartition(n, *cols).sortWithinPartitions(*cols)
    names = [f.name for f in (schema.fields if isinstance(schema, T.StructType)
                              else T._parse_datatype_string(schema).fields)]

    def run(batches):
        import numpy as np
        import pandas as pd

        def emit(pdf):
            if whole_groups:
                out = fn(pdf)
                return out if out is not None else pd.DataFrame(columns=names)
            codes = pdf.groupby(cols, sort=False, dropna=False).ngroup().to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1, [len(pdf)]))
            rows, frames = [], []
            for a, b in zip(cuts[:-1], cuts[1:]):
                out = fn(pdf.iloc[a:b])
                if isinstance(out, dict):
                    rows.append(out)
                elif out is not None and len(out):
                    frames.append(out)
            if rows:
                frames.append(pd.DataFrame(rows, columns=names))
            return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=names)

        def one_group(*rows):
            return pd.concat(rows)[cols].groupby(cols, sort=False, dropna=False).ngroups == 1

        held = []  # frames since the start of the group that the last batch ended in
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if one_group(pdf.head(1), pdf.tail(1), *[f.tail(1) for f in held[-1:]]):
                held.append(pdf)
                continue
            codes = pdf.groupby(cols, sort=False, dropna=False).ngroup().to_numpy()
            cut = int(np.argmax(codes == codes[-1]))
            yield emit(pd.concat([*held, pdf.iloc[:cut]], ignore_index=True))
            held = [pdf.iloc[cut:]]
        if held:
            yield emit(pd.concat(held, ignore_index=True))

    return laid.mapInPandas(run, schema)


def apply_per_window(df: DataFrame, keys: Sequence[str], time: str, size: str, fn: Callable,
                     schema: T.StructType | str, *, whole_groups: bool = False) -> DataFrame:
    """``fn(pandas.DataFrame) -> pandas.DataFrame`` over all rows of each key and window.

    The rows handed to ``fn`` carry ``window_start`` and ``window_end``; see
    :func:`apply_per_group` for ``whole_groups``.
    """
    w = F.window(F.col(time), size)
    d = df.select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    return apply_per_group(d, [*keys, "window_start", "window_end"], fn, schema,
                           whole_groups=whole_groups)
