"""Input columns outside the expected schema. They pass through staging as strings or numbers, regardless of name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, count, when

from salesmill.functions.missing import nullify_marker
from salesmill.functions.numbers import INTEGER_PATTERN, cast_text, parse_number
from salesmill.functions.quoting import deduplicate_names


class ExtraColumns:
    """Temporarily renames the columns of ``raw`` that are not in ``known_columns``."""

    def __init__(self, raw: DataFrame, known_columns: Sequence[str]):
        aliases = [
            name if name in known_columns else f"_extra_{index}"
            for index, name in enumerate(raw.columns)
        ]
        self._originals = {
            alias: name
            for alias, name in zip(aliases, raw.columns)
            if name not in known_columns
        }
        self._rows = raw.toDF(*aliases) if self._originals else raw

    def hidden(self, infer_types: bool = False) -> DataFrame:
        """Return the input with extra columns aliased to avoid collisions with intermediate or derived columns.

        With ``infer_types``, an extra string column is cast to ``bigint`` if all values are integers and none is
        missing, or else to ``double`` if all non-missing values are numeric.
        """
        dtypes = self._rows.dtypes if infer_types else ()
        string_columns = {
            name: nullify_marker(name)
            for name, data_type in dtypes
            if name in self._originals and data_type == "string"
        }
        if not string_columns:
            return self._rows

        def infer_numeric_type(column: Column) -> Column:
            all_integers = bool_and(column.isNotNull() & column.rlike(INTEGER_PATTERN))
            return when(all_integers, "bigint").when(
                count(parse_number(column)) == count(column), "double"
            )

        inferred_types = self._rows.select(
            *map(infer_numeric_type, string_columns.values())
        ).first()
        return self._rows.withColumns(
            {
                name: cast_text(string_columns[name], data_type)
                for name, data_type in zip(string_columns, inferred_types)
                if data_type
            }
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original names, suffixing any that collide with a derived column, as in ``date (2)``."""
        existing_names = (name for name in df.columns if name not in self._originals)
        rename_map = dict(
            zip(
                self._originals,
                deduplicate_names(self._originals.values(), existing_names),
            )
        )
        return (
            df.toDF(*(rename_map.get(name, name) for name in df.columns))
            if rename_map
            else df
        )
