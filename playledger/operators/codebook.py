"""Dictionary encoding of frequent strings, such as user agents, to reduce shuffle size."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.sizes import is_small

MAX_TEXTS = 1024
MAX_TEXT_BYTES = 512


@dataclass(frozen=True)
class Codebook:
    """Per-column dictionaries of frequent strings. Other values pass through, so encoding is always lossless."""

    texts: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> Codebook:
        """Build a codebook in one scan, skipping missing columns and inputs too small to benefit."""
        names = [name for name in columns if name in rows.columns]
        if not names or is_small(rows):
            return cls({})
        value_sql = {
            name: f"IF(octet_length({name}) <= {MAX_TEXT_BYTES}, {name}, '')"
            for name in names
        }
        top_values = rows.selectExpr(
            *(
                f"approx_top_k({value_sql[name]}, {MAX_TEXTS}).item AS {name}"
                for name in names
            )
        )
        return cls(top_values.first().asDict())

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace strings found in the dictionary with null and store their integer codes in new columns."""
        for name in self.texts:
            rows = rows.withColumn(
                _code(name),
                F.array_position(self._listed(name), F.col(name)).cast("int"),
            )
        return rows.withColumns(
            {name: F.when(F.col(_code(name)) == 0, F.col(name)) for name in self.texts}
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the strings replaced by ``encode`` and drop the code columns."""
        decoded = {
            name: F.coalesce(name, F.get(self._listed(name), F.col(_code(name)) - 1))
            for name in self.texts
        }
        return rows.withColumns(decoded).drop(*map(_code, self.texts))

    def _listed(self, name: str) -> Column:
        return F.from_json(F.lit(json.dumps(self.texts[name])), "array<string>")


def _code(name: str) -> str:
    return f"_{name}_code"
