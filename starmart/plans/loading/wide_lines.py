"""Parse wide-format files, each of which has its own header in line 1.

Thousands of files with different headers cannot share a schema. Lines are therefore kept as arrays,
matched to their header in a single join on `file_id`, and only then exploded into cells.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, posexplode, when

from starmart.functions.delimited import split_unquoted
from starmart.operators import sizing
from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize


def split_fields() -> Column:
    """Split the `line` column on commas. Wide files do not use quoting."""
    return split_unquoted("line", ",")


@dataclass(frozen=True)
class Outline:
    """File headers and size estimates, collected in one pass, to detect files too big for one task.

    `marks` holds each file's line 1, plus one sample row per additional task's worth of lines.
    """

    marks: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Outline":
        is_header = col("line_no") == 1
        sampled_lines = lines.filter(
            is_header | (col("line_no") % (sizing.HOT_KEY_ROWS + 1) == 0)
        )
        row_weight = when(is_header, 1).otherwise(sizing.HOT_KEY_ROWS).alias("_rows")
        header = when(is_header, split_fields()).alias("header")
        return cls(materialize(sampled_lines.select("file_id", header, row_weight)))

    @property
    def headers(self) -> DataFrame:
        """`file_id, header` for each file that has a header line."""
        return self.marks.filter("header IS NOT NULL").select("file_id", "header")

    @property
    def names(self) -> DataFrame:
        """`file_id, column_no, name` for each header column. Column 1 is the time column."""
        names = self.headers.select(
            "file_id", posexplode("header").alias("position", "name")
        )
        return names.select("file_id", (col("position") + 1).alias("column_no"), "name")

    def attach(
        self, lines: DataFrame, file_metadata: DataFrame | None = None
    ) -> DataFrame:
        """Add each line's `fields`, its file's `header`, and `fits`: whether their lengths match.

        `file_metadata` optionally overrides `file_id, header`. Its header may hold any per-column
        value in place of the column name, and it may include additional file-level columns.
        """
        file_metadata = self.headers if file_metadata is None else file_metadata
        return (
            join_lookup(
                lines,
                file_metadata,
                ["file_id"],
                census=self.marks,
                identity=["line_no"],
            )
            .withColumn("fields", split_fields())
            .withColumn("fits", array_size("fields").eqNullSafe(array_size("header")))
        )


def explode_cells(lines_with_header: DataFrame) -> DataFrame:
    """Explode the well-formed data lines from `Outline.attach` into cells, including empty ones.

    Returns `file_id, line_no, column_no, time_id, heading, cell`, with all text left unparsed.
    """
    exploded = lines_with_header.filter("line_no > 1 AND fits").selectExpr(
        "file_id",
        "line_no",
        "fields[0] AS time_id",
        "posexplode(arrays_zip(header, fields)) AS (position, pair)",
    )
    return exploded.filter("position > 0").selectExpr(
        "file_id",
        "line_no",
        "position + 1 AS column_no",
        "time_id",
        "pair.header AS heading",
        "pair.fields AS cell",
    )
