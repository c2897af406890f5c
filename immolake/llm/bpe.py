"""Byte-pair encoding of whole tables through a table of distinct words.

White space always separates tokens, so a text's ids are its words' ids in order. Texts are
split into words in Spark and counted; each of the most frequent words, at most
``COMMON_WORDS``, is encoded once, and its ids are put back by position wherever it occurs.
The many words that occur once or a few times are encoded where they stand: joining them
back would move all ids of the corpus twice. Decoding looks each id up in the table of
pieces.

Works for vocabularies that drop white space and name no decoder: their decoded text is the
pieces joined by one space. Odd input: a null text counts as empty and has no ids; repeated
rows each get theirs; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.session import stored

#: Bound of the words sent to every executor, and of their length in characters.
COMMON_WORDS = 262_144
COMMON_WORD_CHARS = 64
#: Other words that a worker process remembers before it starts to forget those not met again.
KNOWN_WORDS = 150_000
#: Marks of words met once, by hash.
MARKS = 1 << 22


def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordIds(dict):
    """The ids of words, as little-endian 32-bit numbers; a new word is encoded when asked for.

    Most distinct words occur only once, so a word is kept when it comes a second time. Words are
    kept in two generations. When the newer one is full, it becomes the older one
    and that one is dropped, so words in use stay and memory is bounded. ``common`` words
    always stay.
    """

    def __init__(self, tokenizer, common: dict[bytes, bytes] | None = None):
        super().__init__(common or {})
        self.tokenizer, self.common, self.older = tokenizer, common or {}, {}
        self.limit = len(self) + KNOWN_WORDS
        self.met, self.marks = bytearray(MARKS), 0
        ids = [tokenizer.encode(letters, add_special_tokens=False).ids for letters in (string.ascii_uppercase, string.ascii_lowercase)]
        self.folds_case = ids[0] == ids[1]
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            mark = hash(word) % MARKS
            if not self.met[mark]:
                self.met[mark] = 1
                self.marks += 1
                if self.marks > MARKS // 2:
                    self.met, self.marks = bytearray(MARKS), 0
                return ids
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
            self.update(self.common)
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        if self.folds_case:
            # Fewer distinct words; but special tokens count only as they are written.
            lower = text.lower()
            if not any(token in lower for token in self.special):
                text = lower
        return b"".join(map(self.__getitem__, text.split()))


def common_words(texts: DataFrame, tokenizer) -> dict[bytes, bytes]:
    """The ids of the most frequent words of column ``text``: whole classes of counts, while all fit the bound."""
    letters = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts.select(F.explode(F.split(letters, r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    counted = stored(words.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") > 1) & (F.length("word") <= COMMON_WORD_CHARS)))
    level = F.floor(F.log("n") * 16)
    taken, least = 0, None
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > COMMON_WORDS:
            break
        least = row["level"]
    if least is None:
        return {}
    shared = texts.sparkSession.sparkContext.broadcast(WordIds(tokenizer))

    def encode(batches):
        for batch in batches:
            found = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array([shared.value[w] for w in found], pa.binary())], ["word", "ids"])

    chosen = counted.where(level >= least).select(F.col("word").cast("binary").alias("word"))
    table = chosen.mapInArrow(encode, "word binary, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def encode(docs: DataFrame, tokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ``ids``): the token ids of each whole text, without special tokens added."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A broadcast value lives as long as its worker process, and so do the words met there.
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(tokenizer, common_words(texts, tokenizer)))

    def look_up(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [shared.value.of_text(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])

    rows = texts.withColumn("text", F.col("text").cast("binary"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(look_up, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(ids, tokenizer):
    """Column of texts for a column of id arrays, special tokens included."""
    if tokenizer.decoder is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [None] * (max(vocabulary.values()) + 1)
    for piece, at in vocabulary.items():
        pieces[at] = piece
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.array_join(F.transform(ids, lambda at: F.get(table, at)), " ")
