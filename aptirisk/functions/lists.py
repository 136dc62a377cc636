"""Trial-list functions: comma-separated cells to arrays and array summaries.

Every list is parsed once into an array column and summarised with Spark's
higher-order array functions in the following projections, so the work stays
in the scan stage: no explode, no regroup, no shuffle and no Python.

Expressions are written as Spark SQL text and handed to the JVM in one call
each; a feature table has thousands of expression nodes, and building them one
Python call per node costs more than running the job on small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import EPS, Contrast
from .text import DECIMAL_SQL, q

EMPTY = "CAST(array() AS array<double>)"


def parse_lenient_sql(c: str) -> str:
    return (f"transform(split({q(c)}, ',', -1), "
            f"t -> CASE WHEN t RLIKE '{DECIMAL_SQL}' THEN CAST(t AS DOUBLE) END)")


def parse_lenient(c: str) -> Column:
    """Split on every comma; a numeric token becomes its value, any other token NULL.

    '1,,2,' -> [1, NULL, 2, NULL]; '1,x,2' -> [1, NULL, 2]; NULL -> NULL.
    The array length is always the number of commas plus one.
    """
    return F.expr(parse_lenient_sql(c))


def parse_strict_sql(c: str) -> str:
    tokens = f"filter(split({q(c)}, ',', -1), t -> trim(t) != '')"
    ok = f"forall({tokens}, t -> trim(t) RLIKE '{DECIMAL_SQL}' OR lower(trim(t)) = 'nan')"
    values = f"transform({tokens}, t -> CASE WHEN lower(trim(t)) = 'nan' THEN NULL ELSE CAST(trim(t) AS DOUBLE) END)"
    return f"CASE WHEN {q(c)} IS NOT NULL AND {ok} THEN {values} ELSE {EMPTY} END"


def parse_strict(c: str) -> Column:
    """Drop blank tokens; any token that is neither numeric nor 'nan' empties the list.

    'nan' (any case) stays as a NULL element. A NULL cell gives an empty array.
    '1,,2,' -> [1, 2]; '1,x,2' -> []; '1,nan,2' -> [1, NULL, 2]; '-' -> [].
    """
    return F.expr(parse_strict_sql(c))


def mean_sql(arr: str) -> str:
    """Mean of the non-NULL elements of an array expression; NULL when there are none."""
    vals = f"array_compact({arr})"
    return (f"CASE WHEN size({vals}) > 0 THEN "
            f"aggregate({vals}, 0D, (a, x) -> a + x) / size({vals}) END")


# ---- the ten list statistics -------------------------------------------------
# All lists of a row are summarised together: one array of cells becomes one array
# of structs, so a table of thirty lists costs one expression per stage and not
# thirty. Generated code of that size runs for minutes before the JVM compiles it.

# A cell in which a token is more than digits and a dot behind a digit. All others can be cast as they are.
NOT_PLAIN_SQL = r"[^0-9.,]|[.](?<![0-9][.])"


def _parse_cell_sql(c: str) -> str:
    """``parse_lenient_sql`` of the cell ``c``, without a pattern match for every token of a plain cell."""
    return (f"CASE WHEN {c} RLIKE '{NOT_PLAIN_SQL}' "
            f"THEN transform(split({c}, ',', -1), t -> CASE WHEN t RLIKE '{DECIMAL_SQL}' THEN CAST(t AS DOUBLE) END) "
            f"ELSE transform(split({c}, ',', -1), t -> if(t = '', NULL, try_cast(t AS DOUBLE))) END")


def _median_sql(srt: str, n: str) -> str:
    return (f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) WHEN {n} % 2 = 1 THEN get({srt}, {n} div 2) "
            f"ELSE (get({srt}, {n} div 2 - 1) + get({srt}, {n} div 2)) / 2.0D END")


def lists_group(lists) -> list[list[str]]:
    """The ten statistics of every list in ``lists`` as one staged group.

    Stages: parse; count and sorted valid values; valid count and sum; mean;
    deviation and places in the sorted values; one column per statistic.
    """
    lists = list(lists)
    if not lists:
        return [[]] * CHAIN_LENGTH

    def each(fields: str, source: str = "__lists") -> list[str]:
        return [f"transform(`{source}`, s -> named_struct({fields})) AS `__lists`"]

    carried = "'cnt', s.cnt, 'srt', s.srt, 'n', s.n, 'sum', s.sum"
    squares = "aggregate(s.srt, 0D, (a, x) -> a + (x - s.mean) * (x - s.mean))"
    return [
        [f"transform(array({', '.join(q(n) for n in lists)}), c -> {_parse_cell_sql('c')}) AS `__cells`"],
        each("'cnt', coalesce(array_size(s), 0), 'srt', sort_array(array_compact(s))", "__cells"),
        each("'cnt', s.cnt, 'srt', s.srt, 'n', coalesce(array_size(s.srt), 0), "
             "'sum', aggregate(s.srt, 0D, (a, x) -> a + x)"),
        each(f"{carried}, 'mean', CASE WHEN s.n > 0 THEN s.sum / s.n END"),
        each(f"'mean', s.mean, 'std', CASE WHEN s.n > 0 THEN sqrt({squares} / s.n) END, 'min', get(s.srt, 0), "
             f"'max', CASE WHEN s.n > 0 THEN get(s.srt, s.n - 1) END, 'median', {_median_sql('s.srt', 's.n')}, "
             "'cnt', s.cnt, 'n', s.n, 'sum', s.sum"),
        [e for i, n in enumerate(lists) for e in _outputs(f"get(`__lists`, {i})", n)],
    ]


def _outputs(s: str, name: str) -> list[str]:
    return [
        f"{s}.mean AS `{name}_mean`",
        f"{s}.std AS `{name}_std`",
        f"{s}.min AS `{name}_min`",
        f"{s}.max AS `{name}_max`",
        f"{s}.median AS `{name}_median`",
        f"CAST({s}.cnt AS INT) AS `{name}_count`",
        f"CAST({s}.cnt - {s}.n AS INT) AS `{name}_nan_count`",
        f"{s}.std / ({s}.mean + {EPS}D) AS `{name}_cv`",
        f"{s}.sum AS `{name}_sum`",
        f"CAST({s}.n AS INT) AS `{name}_non_nan_count`",
    ]


def keep_sql(keep) -> list[str]:
    return [q(c) for c in keep]


def list_stats(df, lists, keep=()):
    """Add the ten statistics ``<list>_<stat>`` of every list in ``lists``.

    mean, std (population), min, max, median (middle two averaged), count (all
    tokens), nan_count (non-numeric tokens), cv = std / (mean + 1e-6), sum and
    non_nan_count. A NULL cell gives counts 0 and NULL elsewhere; a cell with no
    numeric token keeps its counts and sum 0.
    """
    return run_chain(df, keep, [lists_group(lists)])


# ---- staged chains -----------------------------------------------------------
# A feature group is a list of CHAIN_LENGTH stages; each stage is the list of SQL
# expressions the group contributes to one projection (columns it still needs
# later are passed through by name). ``run_chain`` runs all groups side by side,
# so a whole feature table is CHAIN_LENGTH narrow projections.

CHAIN_LENGTH = 6


def passthrough_group(exprs: list[str], names: list[str]) -> list[list[str]]:
    """A group computed in the first stage and carried unchanged to the end."""
    carried = [q(n) for n in names]
    return [exprs] + [carried] * (CHAIN_LENGTH - 1)


def run_chain(df, keep, groups):
    """Run staged groups side by side beside the ``keep`` columns."""
    k = keep_sql(keep)
    out = df
    for i in range(CHAIN_LENGTH):
        out = out.selectExpr(*k, *[e for g in groups for e in g[i]])
    return out


def strict_tokens_sql(c: str) -> str:
    """Non-blank comma tokens of a cell (NULL for a NULL cell)."""
    return f"filter(split({q(c)}, ',', -1), t -> trim(t) != '')"


def strict_values_sql(tokens: str) -> str:
    """Strict values from staged tokens: empty if any token is neither numeric nor 'nan'."""
    ok = f"forall({tokens}, t -> trim(t) RLIKE '{DECIMAL_SQL}' OR lower(trim(t)) = 'nan')"
    values = f"transform({tokens}, t -> CASE WHEN trim(t) RLIKE '{DECIMAL_SQL}' THEN CAST(trim(t) AS DOUBLE) END)"
    return f"CASE WHEN {ok} THEN {values} ELSE {EMPTY} END"


def _codes(codes) -> str:
    return ", ".join(f"{float(v)}D" for v in codes)


def contrast_group(spec: Contrast) -> list[list[str]]:
    """Stroop interference and three accuracies of a subtest, as a staged group.

    Lists are parsed strictly. Unequal list lengths make all four outputs NULL;
    all-empty lists give accuracies 0. ``stroop_delta`` is the mean incongruent
    time minus the mean congruent time, NULL when either side has no time.
    """
    p = spec.prefix
    roles = [("c", spec.condition), ("t", spec.time)] + ([("r", spec.response)] if spec.response else [])
    s1 = [f"{strict_tokens_sql(src)} AS `__k{r}_{p}`" for r, src in roles]
    s2 = [f"{strict_values_sql(f'`__k{r}_{p}`')} AS `__{r}_{p}`" for r, _ in roles]
    sizes = [f"size(`__{r}_{p}`)" for r, _ in roles]
    same = " AND ".join(f"{sizes[0]} = {x}" for x in sizes[1:])
    zipped = f"arrays_zip({', '.join(f'`__{r}_{p}`' for r, _ in roles)})"
    s3 = [f"{zipped} AS `__z_{p}`", f"{same} AS `__same_{p}`", f"{sizes[0]} AS `__len_{p}`"]
    fc, ft = f"e.`__c_{p}`", f"e.`__t_{p}`"
    carry = [f"`__same_{p}`", f"`__len_{p}`"]
    s4 = carry + [f"filter(`__z_{p}`, e -> {fc} IN ({_codes(spec.congruent)})) AS `__con_{p}`",
                  f"filter(`__z_{p}`, e -> {fc} IN ({_codes(spec.incongruent)})) AS `__inc_{p}`"]
    if spec.response:
        fr = f"e.`__r_{p}`"
        ok_con = ok_inc = f"{fr} = 1D"
    else:
        ok_con = f"{fc} IN ({_codes(spec.correct_congruent)})"
        ok_inc = f"{fc} IN ({_codes(spec.correct_incongruent)})"
    s5 = carry + [
        f"size(`__con_{p}`) AS `__ncon_{p}`", f"size(`__inc_{p}`) AS `__ninc_{p}`",
        f"size(filter(`__con_{p}`, e -> {ok_con})) AS `__kcon_{p}`",
        f"size(filter(`__inc_{p}`, e -> {ok_inc})) AS `__kinc_{p}`",
        f"array_compact(transform(`__con_{p}`, e -> {ft})) AS `__tcon_{p}`",
        f"array_compact(transform(`__inc_{p}`, e -> {ft})) AS `__tinc_{p}`"]

    def mean(a):
        return f"CASE WHEN size({a}) > 0 THEN aggregate({a}, 0D, (x, y) -> x + y) / size({a}) END"

    same_c, eps = f"`__same_{p}`", f"{EPS}D"
    s6 = [
        f"CASE WHEN {same_c} THEN {mean(f'`__tinc_{p}`')} - {mean(f'`__tcon_{p}`')} END AS `{p}_stroop_delta`",
        f"CASE WHEN {same_c} THEN `__kcon_{p}` / (`__ncon_{p}` + {eps}) END AS `{p}_con_accuracy`",
        f"CASE WHEN {same_c} THEN `__kinc_{p}` / (`__ninc_{p}` + {eps}) END AS `{p}_incon_accuracy`",
        f"CASE WHEN {same_c} THEN (`__kcon_{p}` + `__kinc_{p}`) / (`__len_{p}` + {eps}) END AS `{p}_total_accuracy`",
    ]
    return [s1, s2, s3, s4, s5, s6]


def error_ratio_group(name: str, wrong: tuple[int, ...]) -> list[list[str]]:
    """Share of wrong codes in a strictly parsed list (NULL when the list is empty)."""
    a = f"`__e_{name}`"
    out = f"`{name}_incorrect_ratio`"
    s1 = [f"{strict_tokens_sql(name)} AS `__ek_{name}`"]
    s2 = [f"{strict_values_sql(f'`__ek_{name}`')} AS {a}"]
    s3 = [f"CASE WHEN size({a}) > 0 THEN size(filter({a}, x -> x IN ({_codes(wrong)}))) "
          f"/ (size({a}) + {EPS}D) END AS {out}"]
    return [s1, s2, s3, [out], [out], [out]]


def mean_of_numeric_tokens(c: str) -> Column:
    """Mean of a list's numeric tokens (NULL when there are none)."""
    return F.expr(mean_sql(parse_lenient_sql(c)))


def pooled_mean(cols) -> Column:
    """Mean of all numeric tokens pooled over several list cells of one row."""
    arrays = ", ".join(f"coalesce({parse_lenient_sql(c)}, {EMPTY})" for c in cols)
    return F.expr(mean_sql(f"concat({arrays})"))
