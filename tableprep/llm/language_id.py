"""Language identification by compression.

Text compresses best beside text of its own language.  Each language has a
zstandard dictionary made of raw sample text; a document is compressed with
every dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 4096
LEVEL = 6
RESULT = "lang string, score double, sure boolean"


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", samples: int = 256,
                    sample_chars: int = 400) -> dict[str, bytes]:
    """Raw dictionary content for each language of ``docs``.

    Each language gives at most ``samples`` documents, chosen by a hash of
    their text, and ``sample_chars`` characters of each, so what reaches the
    driver is bounded for each language.  Rows with a null language or text
    are passed over.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    chosen = rows.groupBy("lang", F.pmod("h", F.lit(samples)).alias("slot")).agg(F.min("h").alias("h"))
    hashes = [r["h"] for r in chosen.select("h").distinct().collect()]
    found = (rows.where(F.col("h").isin(hashes)).select("lang", "h", F.substring("text", 1, sample_chars).alias("text"))
             .distinct().collect() if hashes else [])
    content: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r["lang"], r["h"])):
        content.setdefault(row["lang"], []).append(row["text"].lower())
    return {name: "\n".join(texts).encode() for name, texts in content.items()}


def identify_language(text: Column, languages: dict[str, bytes], margin: float = 0.02) -> Column:
    """``struct(lang, score, sure)`` for a text.

    The whole text is compressed, in pieces of ``PIECE`` bytes so that a long
    text can't serve as its own dictionary.  ``score`` is the share by which
    the best result beats the second (1 with a single language).  ``sure`` is
    false where it is below ``margin``; a caller that wants such texts
    rejected drops them.  A null text or one without letters is ``und`` with
    score 0, as is every text when no language was learned.
    """
    known = sorted(languages.items())

    @F.pandas_udf(RESULT)
    def identified(texts: pd.Series) -> pd.DataFrame:
        packers = []
        for _, content in known:
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False).compress)

        def one(text: str | None) -> tuple[str, float, bool]:
            if not packers or not text or not any(map(str.isalpha, text)):
                return "und", 0.0, False
            body = text.lower().encode("utf-8", "replace")
            pieces = [body[i:i + PIECE] for i in range(0, len(body), PIECE)]
            sizes = sorted((sum(len(pack(p)) for p in pieces), i) for i, pack in enumerate(packers))
            score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return known[sizes[0][1]][0], score, score >= margin

        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "sure"])

    return identified(text)
