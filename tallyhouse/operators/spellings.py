"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string is indexed by itself and by all of its single-character deletion variants. Two strings
differ by a substitution if deleting the same position gives the same variant, and by an insertion
if one is a variant of the other. All strings matching on a variant can therefore be linked to one
representative, so the edge count grows with total string length, not the string count squared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A variant stores only a chunk of this many characters around the edit. The rest of the string is
# hashed with SHA-256; otherwise its variants would take space quadratic in its length.
_STRETCH = 64

_UNCHANGED = -1


def build_one_edit_edges(df: DataFrame) -> DataFrame:
    """Build edges between distinct strings, given as `id` and `text`, that differ by one code point.

    Not every such pair gets an edge, but the connected components are the same as if it did.
    """
    text = F.col("text")
    start = F.col("start")
    delete_pos = F.col("cut")

    def get_chunk(width: int) -> Column:
        return F.substring(text, start + 1, width)

    def hash_context(width: int) -> Column:
        prefix = F.left(text, start)
        suffix = F.substr(text, start + 1 + width)
        digest = F.unhex(F.sha2(F.concat(F.sha2(prefix, 256), suffix), 256))
        return F.when((prefix != "") | (suffix != ""), digest).alias("surroundings")

    chunk_starts = F.sequence(F.lit(0), F.length(text), F.lit(_STRETCH))
    chunks = df.select("id", "text", F.explode(chunk_starts).alias("start"))
    originals = chunks.select(
        "id",
        hash_context(_STRETCH - 1),
        get_chunk(_STRETCH - 1).alias("variant"),
        F.lit(_UNCHANGED).alias("cut"),
    )
    deletion_variants = (
        chunks.filter(start < F.length(text))
        .select("id", hash_context(_STRETCH), get_chunk(_STRETCH).alias("text"))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text) - 1)))
        .select(
            "id",
            "surroundings",
            F.concat(F.left(text, delete_pos), F.substr(text, delete_pos + 2)),
            "cut",
        )
    )

    variant_window = Window.partitionBy("variant", "surroundings").orderBy("cut")
    deletion_match_id = F.min(F.when(delete_pos == _UNCHANGED, F.col("id"))).over(
        variant_window
    )
    substitution_match_id = F.min("id").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        originals.union(deletion_variants)
        .select(
            "id",
            F.coalesce(deletion_match_id, substitution_match_id).alias("linked_id"),
        )
        .filter(F.col("id") != F.col("linked_id"))
    )
