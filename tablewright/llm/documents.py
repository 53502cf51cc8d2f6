"""Document keys for operators that compute per-document results separately and join them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, xxhash64

from tablewright.operators.joins import lookup_join
from tablewright.storage import unique_name

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, variant: bigint>"


@dataclass(frozen=True)
class Corpus:
    """Document rows with a key that identifies and orders them.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same id and text are one document. Different
    texts with the same id, or with a null id, are separate documents, ordered by a hash of the text.
    """

    rows: DataFrame
    ids_are_unique: bool

    @classmethod
    def of(cls, df: DataFrame) -> Corpus:
        id_counts = df.groupBy("doc_id").count()
        return cls(df, id_counts.filter("count > 1 OR doc_id IS NULL").count() == 0)

    @property
    def key(self) -> Column:
        # With unique ids, a constant adds almost no shuffle data and avoids reading the text column.
        variant = lit(0).cast("bigint") if self.ids_are_unique else xxhash64("text")
        return struct(isnull("doc_id"), "doc_id", variant).cast(KEY_TYPE).alias("doc")

    @property
    def texts(self) -> DataFrame:
        """The document key ``doc`` and the ``text`` of each row."""
        return self.rows.select(self.key, "text")

    def with_texts(self, keys_df: DataFrame) -> DataFrame:
        """Join ``text`` onto ``keys_df``, which must be unique on ``doc``."""
        joined = self._join(self.texts, keys_df, "inner")
        return joined if self.ids_are_unique else joined.dropDuplicates(["doc"])

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join the non-key columns of ``results``, which has at most one row per ``doc``, onto the corpus rows."""
        row_col = unique_name("row")
        result_col = unique_name("decision")
        value_cols = [name for name in results.columns if name != "doc"]
        packed = self.rows.select(self.key, struct("*").alias(row_col))
        joined = self._join(
            packed, results.select("doc", struct(*value_cols).alias(result_col)), how
        )
        return (
            joined.select(f"{row_col}.*", result_col)
            .drop(*value_cols)
            .select("*", f"{result_col}.*")
            .drop(result_col)
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Use a shuffle join, since ``lookup_df`` grows with the corpus. Only duplicate rows can cause key skew."""
        if self.ids_are_unique:
            return df.join(lookup_df.hint("merge"), "doc", how)
        return lookup_join(df, lookup_df, ["doc"], how)


def pack_rows(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and ``text``, and pack the row into a ``row`` struct to avoid column name collisions."""
    return docs.select(
        *keep_cols, "text", struct("*").withField("text", lit("")).alias("row")
    )


def unpack_rows(
    df: DataFrame, text_col: str = "text", changed: str = "false"
) -> DataFrame:
    """Reverse ``pack_rows``, taking the text from ``text_col``. Update any ``n_chars`` where ``changed`` is true."""
    row = col("row").withField("text", col(text_col))
    for field in df.schema["row"].dataType:
        if field.name == "n_chars":
            length = when(expr(changed), F.length(text_col).cast(field.dataType))
            row = row.withField("n_chars", length.otherwise(col("row.n_chars")))
    return df.select(row.alias("row")).select("row.*")
