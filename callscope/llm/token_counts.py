"""Token counts of whole texts from a finite-state form of a merge-based tokenizer.

The tokenizer joins neighbouring pieces of a text, best pair first, until no pair forms a known
piece. Its result can be read off from left to right: the last token of a text is the one token at
its end that would stay apart from the token before it. So a deterministic transducer can follow a
text character by character. A state holds the unfinished pieces that the latest characters could
belong to, each with the token before it, and is annotated with the tokens that entering it adds
(fewer than none where characters that stood alone join up). States are compiled when a text first
needs them and kept for all later texts of the Python process.

Long texts are cut into chunks that run in parallel. Wherever a piece cannot go on, every state a
chunk may have been entered in has become the same one. A chunk's state map is therefore short: the
text before the first such place, the tokens up to the last one, and the text after it. Maps compose
associatively, first within runs of neighbouring chunks and then over the runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, pairwise
from operator import attrgetter, getitem
from re import findall

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from callscope.context import new_run_dir
from callscope.llm.text import map_batches, map_rows
from callscope.sources.tables import materialize, read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a space, and before the first word.
SPACE = "▁"
#: Longer texts are counted in chunks of so many characters.
CHUNK = 1 << 16
#: Chunks whose maps are composed together at first; a Spark string holds fewer such runs than 2 ** 10.
RUN = 1 << 10
#: A process that holds so many states starts afresh (about a kilobyte each).
MAX_STATES = 300_000
TOKEN_LIMIT = 4096


def read_model(folder: str | None = None) -> bytes:
    """The model file of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Node(dict):
    """Next nodes by character, and under ``""`` the piece that ends here. Every node is a key of its own."""

    __hash__, __eq__ = object.__hash__, object.__eq__


class State(dict):
    """Next states by character.

    ``gain``: tokens that entering this state adds. ``token``: the last token so far. ``open``:
    ``(node, token, since)`` for each unfinished piece: its place in the tree of pieces, the token
    before it, and how many tokens fewer the text had there. ``lone``: the first token is a space.
    """

    __slots__ = ("build", "gain", "token", "open", "lone")

    def __missing__(self, char: str) -> State:
        self[char] = found = self.build(self, char)
        return found


class TokenCounter:
    """Counts tokens as the sentencepiece model ``model`` gives them.

    It fits models that leave the text as it is but for spaces, put one before the first word, and
    spell unknown characters in bytes.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = range(self.library.vocab_size())
        special = (self.library.is_byte, self.library.is_control, self.library.is_unknown, self.library.is_unused)
        self.score = {
            self.library.id_to_piece(i): self.library.get_score(i) for i in pieces if not any(f(i) for f in special)
        }
        self.longest = max(map(len, self.score))
        self.tree = Node()
        for piece in self.score:
            # Pieces of several spaces only join what is left over in the end, see `spaces`.
            if not piece.startswith(SPACE * 2) and self.merged(piece) == [piece]:
                reduce(lambda node, char: node.setdefault(char, Node()), piece, self.tree)[""] = piece
        self.apart = lru_cache(1 << 18)(lambda a, b: self.merged(a + b) == [a, b])
        self.spaces = lru_cache(1 << 10)(lambda n: len(self.library.encode(SPACE * (n - 1))) if n > 1 else n)
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.build = self.follow
        self.start = self.state(0, None, (), False)
        self.word = self.state(1, SPACE, ((self.tree.get(SPACE, Node()), None, -1, False),), True)

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, by joining the best pair again and again (the leftmost of equals)."""
        parts = list(text)
        while True:
            pairs = [(self.score[a + b], -k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in self.score]
            if not pairs:
                return parts
            k = -max(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def state(self, gain: int, token: str | None, unfinished: tuple, lone: bool) -> State:
        key = (gain, token, lone, unfinished)
        found = self.states.get(key)
        if found is None:
            self.states[key] = found = State()
            found.build, found.gain, found.token, found.open, found.lone = self.build, gain, token, unfinished, lone
        return found

    def follow(self, state: State, char: str) -> State:
        """The state after ``char``: of the pieces that end here, one stays apart from the token before it."""
        if char == SPACE:
            return self.word  # no piece holds a space behind other characters
        token, gain, first, unfinished = None, 0, state.lone, []
        for node, before, since, lone in (*state.open, (self.tree, state.token, 0, state.lone)):
            if (node := node.get(char)) is None:
                continue
            piece = node.get("")
            if piece and token is None and (before is None or self.apart(before, piece)):
                token, gain, first = piece, since + 1, lone
            if len(node) > ("" in node):
                unfinished.append((node, before, since, lone))
        if token is None:
            return self.state(len(char.encode()), None, (), first)
        if not unfinished:
            token = None  # no piece can reach across this place
        return self.state(gain, token, tuple((n, b, s - gain, o) for n, b, s, o in unfinished), first)

    def tokens(self, text: str) -> int:
        """Tokens of a stretch of text between two places that no piece reaches across."""
        total = 0
        if SPACE * 2 in text:
            for spaces, word in findall(f"({SPACE}{SPACE}+)([^{SPACE}]*)", text):
                # The last space belongs to the word, unless it stays a token of its own.
                lone = reduce(getitem, word, self.word).lone
                total += self.spaces(len(spaces)) - 1 if lone else self.spaces(len(spaces) - 1)
                total -= len(spaces) - 1
        return total + sum(map(attrgetter("gain"), accumulate(text, getitem, initial=self.start)))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self.states) > MAX_STATES:
            self.restart()
        return self.tokens(marked(text, 0))

    def chunk_map(self, text: str) -> tuple[str, int | None, str]:
        """``(head, tokens, tail)`` of a chunk; without a place to part, all of it is head and ``tokens`` is null.

        Only places at least as far in as the longest piece count: no piece that began before the
        chunk gets there.
        """
        states = list(accumulate(text, getitem, initial=self.start))
        places = [
            i for i in range(self.longest, len(text))
            if not states[i].open or text[i] == SPACE != text[i - 1]
        ]
        if not places:
            return text, None, ""
        a, b = places[0], places[-1]
        return text[:a], self.tokens(text[a:b]), text[b:]

    def compose(self, one: tuple, two: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring stretches."""
        if one[1] is None:
            return one[0] + two[0], *two[1:]
        if two[1] is None:
            return *one[:2], one[2] + two[0]
        return one[0], one[1] + self.tokens(one[2] + two[0]) + two[1], two[2]


@lru_cache(1)
def counter(model: bytes) -> TokenCounter:
    """The transducer of a model, shared by all tasks of a Python process."""
    return TokenCounter(model)


def marked(text: str, place: int) -> str:
    """The text with spaces marked as the model has them; ``place`` 0 opens with one."""
    return (SPACE if text and not place else "") + text.replace(" ", SPACE)


def _long_counts(spark: SparkSession, texts: DataFrame, model: bytes) -> DataFrame:
    """``(text_key, n_tokens)`` of distinct long ``texts`` (``text_key``, ``text``)."""
    columns = "text_key binary, k int, head string, tokens long, tail string"

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, k, text[a : a + CHUNK]) for key, text in rows for k, a in enumerate(range(0, len(text), CHUNK)))

    def one_map(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, k, *counter(model).chunk_map(marked(chunk, k))) for key, k, chunk in rows)

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, k, maps in rows:
            yield key, k, *reduce(counter(model).compose, [(m["head"], m["tokens"], m["tail"]) for m in maps])

    def total(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, _, head, tokens, tail in rows:
            yield key, counter(model).tokens(head) + (tokens or 0) + counter(model).tokens(tail)

    maps = map_rows(texts, "text_key binary, k int, chunk string", cut, 10).repartition("text_key", "k")
    maps = map_rows(maps, columns, one_map)
    ordered = F.sort_array(F.collect_list(F.struct("k", "head", "tokens", "tail")))
    for size in (RUN, RUN):
        runs = maps.withColumn("run", F.expr(f"k div {size}").cast("int")).groupBy("text_key", "run").agg(ordered)
        maps = map_rows(runs, columns, joined)
    return map_rows(maps, "text_key binary, n_tokens long", total)


def count_tokens(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``n_bytes`` is the length in UTF-8. Null texts count as empty and have no tokens; repeated rows
    and null ids keep their rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    is_long = F.length("text") > CHUNK

    def convert(batch) -> list:
        count = counter(model).count
        return [batch.column("doc_id"), batch.column("n_bytes"), [count(t) for t in batch.column("text").to_pylist()]]

    columns = "doc_id long, n_bytes long, n_tokens long"
    short = map_batches(docs.filter(~is_long).select("doc_id", size, "text"), columns, convert)
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    folder = new_run_dir(spark, "token_counts")
    long = materialize(spark, docs.filter(is_long).select("doc_id", size, key, "text"), f"{folder}/long")
    counts = _long_counts(spark, long.select("text_key", "text").dropDuplicates(["text_key"]), model)
    return short.union(long.drop("text").join(counts, "text_key").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds a context of 4,096 tokens; null texts have none."""
    counts = count_tokens(spark, read_table(spark, data_dir, "documents"), read_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
