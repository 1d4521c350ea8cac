"""Token ids and exact token counts of a public byte-level BPE vocabulary.

`TokenIds` gives the library's ids. Words repeat, so the ids of a word are kept and a text
is looked up word by word; a text with doubled white space or a special token, where a
word's ids depend on its neighbours, goes to the library whole.

`PrefixCounts` stores, for every prefix of a word, how many tokens it has, by dynamic
programming: the last token of a prefix is the one whose left neighbour, the last token of
a shorter prefix, stays as it is beside it. The counts of a text's prefixes are sums of
these, which answers how long a text is, how many tokens a part has and how much of it
fits a budget without encoding it again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACES = re.compile(r"\s\s")
# Marks that always start a new token after a letter (an apostrophe may not).
MARKS = ".,;:!?%*&#$|"
# Words that a process remembers; further ones are worked out each time.
REMEMBERED = 400_000
# Letters at the beginning of words whose prefixes are remembered for other words.
SHARED = 7


def entangled(text: str) -> bool:
    """Whether the text has white space whose tokens depend on more than one word."""
    return text[:1].isspace() or text[-1:].isspace() or SPACES.search(text) is not None


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TokenIds(dict):
    """Ids of a text as little-endian unsigned 32-bit numbers; the dict holds words' ids."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.line_end = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        ids = self[core] + self[word[len(core):]] if core != word and core[-1:].isalpha() else self._whole(word)
        if len(self) < 3 * REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text or entangled(text) or any(s in text for s in self.special):
            return self._whole(text)
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(b"".join(map(self.__getitem__, [first, *[" " + w for w in rest]])))
        return self.line_end.join(lines)


class WordTotals(dict):
    """The tokens of whole words, from the counts of their prefixes."""

    def __init__(self, prefixes: PrefixCounts):
        super().__init__({"": 0})
        self.prefixes = prefixes

    def __missing__(self, word: str) -> int:
        core = word.rstrip(MARKS)
        split = core != word and core[-1:].isalpha()
        n = self[core] + self[word[len(core):]] if split else self.prefixes[word][-1]
        if len(self) < 3 * REMEMBERED:
            self[word] = n
        return n


class PrefixCounts(dict):
    """Token counts of all prefixes; the dict holds words' counts, one per prefix length."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.vocabulary = spec["model"]["vocab"]
        self.longest = max(map(len, self.vocabulary))
        # The merges alone, over the vocabulary's own letters for bytes.
        self.merges = Tokenizer.from_str(json.dumps(spec | {
            "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}))
        # Bytes that print stand for themselves, the others for code points from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.letters = [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]
        self.stays: dict[tuple[str, str], bool] = {}
        self.totals = WordTotals(self)
        #: What is known about the first letters of words, which many words share.
        self.heads: dict[str, tuple[list[str], list[int], int]] = {}

    def _stays(self, left: str, right: str) -> bool:
        """Whether `left` and `right`, side by side, are encoded as just these tokens."""
        stays = self.merges.encode(left + right).tokens == ([left, right] if left else [right])
        if len(self.stays) < REMEMBERED:
            self.stays[left, right] = stays
        return stays

    def _merged(self, word: str) -> list[int]:
        """Counts at each character's end of a word that the split pattern leaves whole."""
        data = word.encode("utf-8", "surrogatepass")
        text = "".join(map(self.letters.__getitem__, data))
        head = text[:SHARED]
        last, counts, begin = self.heads.get(head) or ([""], [0], 0)
        last, counts = last.copy(), counts.copy()
        vocabulary, known = self.vocabulary, self.stays
        for end in range(len(last), len(text) + 1):
            if end == SHARED + 1 and len(self.heads) < REMEMBERED // 4:
                self.heads[head] = last.copy(), counts.copy(), begin
            # Exactly one start is right; mostly the last token grows or a short one begins.
            for start in chain((begin,), range(end - 1, max(0, end - self.longest) - 1, -1)):
                token = text[start:end]
                if token in vocabulary:
                    stays = known.get((last[start], token))
                    if stays or stays is None and self._stays(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        begin = start
                        break
        if len(data) == len(word):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def __missing__(self, word: str) -> list[int]:
        """Counts of word[:1], word[:2], ... for a stretch without inner white space."""
        counts: list[int] = []
        before = 0
        for piece in SPLIT.findall(word):
            if piece[0] == "'" and len(piece) > 1 and piece[1:].isalpha():  # a clitic; its prefixes split elsewhere
                own = [sum(self._merged(p)[-1] for p in SPLIT.findall(piece[:k])) for k in range(1, len(piece) + 1)]
            else:
                own = self._merged(piece)
            counts += [before + n for n in own]
            before = counts[-1]
        if len(self) < REMEMBERED // 4:
            self[word] = counts
        return counts

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words with the space before them, and line ends."""
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out += [first, *[" " + w for w in rest], "\n"]
        return out[:-1]

    def _stretches(self, text: str) -> list[str]:
        """The text cut at places that no token spans."""
        return SPLIT.findall(text) if entangled(text) else self._words(text)

    def totals_of(self, text: str) -> list[tuple[str, int]]:
        """(stretch, tokens) in order; a special token inside the text is a stretch of one."""
        if not any(s in text for s in self.special):
            return [(w, self.totals[w]) for w in self._stretches(text) if w]
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [(w, self.totals[w]) for w in self._stretches(text[at:m.start()]) if w] + [(m[0], 1)]
            at = m.end()
        return out + [(w, self.totals[w]) for w in self._stretches(text[at:]) if w]

    def count(self, text: str) -> int:
        if entangled(text) or any(s in text for s in self.special):
            return sum(n for _, n in self.totals_of(text))
        return sum(map(self.totals.__getitem__, self._words(text)))

    def prefixes(self, text: str) -> list[int]:
        """Tokens of text[:1], text[:2], ..., text, each as if it were encoded alone."""
        counts: list[int] = []
        before = gap = 0  # gap: where the white space that a prefix may end in began
        for word, n in self.totals_of(text):
            at = len(counts)
            if word in self.special:
                counts += [before + self.count(word[:k]) for k in range(1, len(word))] + [before + 1]
            else:
                counts += [before + k for k in self[word]]
            before += n
            # White space at the end of a prefix is one stretch, however the full text splits it.
            for k in range(at, len(counts)):
                if not text[k].isspace():
                    gap = k + 1
                elif k > gap:
                    base = counts[gap - 1] if gap else 0
                    counts[k] = base + self._merged(text[gap:k + 1])[-1]
        return counts

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix, up to the end of the first stretch that goes over
        the budget, which has at most `budget` tokens."""
        stretches = self.totals_of(text)
        chars = used = 0
        for (word, _), total in zip(stretches, accumulate(n for _, n in stretches), strict=True):
            if total > budget:
                inside = [] if word in self.special else self[word]
                return chars + max((k for k, n in enumerate(inside, 1) if used + n <= budget), default=0)
            chars, used = chars + len(word), total
        return chars


@cache
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


@cache
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def count_tokens(docs: DataFrame, limit: int = 512, path: str | None = None) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and fitting_chars, how much of the text `limit`
    tokens hold, for every row; a null text counts as empty."""
    path = path or vocabulary_path()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(path)
        for batch in rows:
            texts = [t.as_py() or "" for t in batch.column("text")]
            tokens = [counts.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
                pa.array([counts.fitting(t, limit) if n > limit else len(t) for t, n in zip(texts, tokens, strict=True)],
                         pa.int64()),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint")
