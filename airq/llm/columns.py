"""Keeping a table's own columns apart from the helper columns of an operator."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

#: The columns of a documents table, which operators read by name.
DOCUMENT = frozenset({"doc_id", "text", "lang", "source", "n_chars"})


def own_columns_kept(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let `operator` work on a table whose columns may have any names.

    Columns that it doesn't read are renamed while it runs.  A column that it adds gives
    way to one of the same name that the table already has.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        read = DOCUMENT | {value for value in (*args, *kwargs.values()) if isinstance(value, str)}
        prefix = "own_column_"
        while any(name.startswith(prefix) for name in docs.columns):
            prefix += "_"
        hidden = {f"{prefix}{i}": name for i, name in enumerate(docs.columns) if name not in read}
        inner = {name: other for other, name in hidden.items()}
        found = operator(docs.toDF(*(inner.get(name, name) for name in docs.columns)), *args, **kwargs)
        found = found.drop(*(name for name in found.columns if name in inner))
        return found.toDF(*(hidden.get(name, name) for name in found.columns))

    return run
