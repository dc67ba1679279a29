"""SentencePiece vocabularies: pieces, byte fallback and which pieces can follow each other.

In a model of type BPE a text's pieces are what its merges leave. They can be
found from left to right: a sequence of pieces is the encoding exactly if each
two neighbours stay apart, that is, no merge across their border would come before
the merges that built them. So the encoding of every prefix has one possible
last piece, and a forward pass over positions finds it. In a model of type
unigram any piece can follow any other, and the best sum of scores decides.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

#: Stands for a blank.
BLANK = "▁"
#: No piece has a blank after another character or a line break beside one, so texts can be cut there.
PRETOKEN = f"{BLANK}*[^{BLANK}\\n]+|\\n|{BLANK}+"

#: Pairs of pieces for which a worker keeps whether they stay apart.
MOST_PAIRS = 400_000


def default_model() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def marked(text: str) -> str:
    """The text as the vocabulary spells it: one blank before it, and blanks as signs of their own."""
    return BLANK + text.replace(" ", BLANK) if text else ""


class Pieces:
    """A vocabulary: ids and scores of pieces, ids of single bytes."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int], unknown: int, merges: bool) -> None:
        self.ids, self.scores, self.byte_ids, self.unknown, self.merges = ids, scores, byte_ids, unknown, merges
        self.longest = max(map(len, ids))
        self._spines: dict[tuple[str, int], list[tuple[str, float, float]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._apart_ids: dict[int, bool] = {}

    @classmethod
    def read(cls, path: str) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = type(model.pieces[0])
        usual = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(re.search(f"[^{BLANK}]{BLANK}|\\n", p) for p in usual):
            raise ValueError(f"{path} has pieces that go beyond a word")
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        unknown = next((i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN), 0)
        pieces = cls({p: i for p, (i, _) in usual.items()}, {p: s for p, (_, s) in usual.items()}, byte_ids, unknown,
                     model.trainer_spec.model_type == model.trainer_spec.BPE)
        assert pieces.inner and pieces.sizes and pieces.usable_ids  # found here once, not by each task
        return pieces

    def fallback(self, character: str) -> list[int]:
        """Ids of a character that has no piece: its bytes, or the unknown piece."""
        return [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours merge, the leftmost first, as long as any can."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, float("-inf")), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == float("-inf"):
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    @cached_property
    def usable(self) -> set[str]:
        """The pieces that an encoding can hold; merges may never build some."""
        return {p for p in self.ids if not self.merges or len(p) < 3 or self.merged(p) == [p]}

    @cached_property
    def inner(self) -> set[str]:
        """Neighbouring characters within a piece; between any others a word can be cut."""
        return {p[k:k + 2] for p in self.usable for k in range(len(p) - 1)}

    @cached_property
    def usable_ids(self) -> dict[str, int]:
        return {p: self.ids[p] for p in self.usable}

    @cached_property
    def sizes(self) -> dict[str, tuple[int, ...]]:
        """Lengths worth a try, the longest first, where a text goes on with these four characters; others have up to 3."""
        out: dict[str, set[int]] = {}
        for p in self.usable:
            if len(p) > 3:
                out.setdefault(p[:4], {1, 2, 3}).add(len(p))
        return {start: tuple(sorted(found, reverse=True)) for start, found in out.items()}

    def parts(self, word: str) -> list[str]:
        """``word`` cut wherever that doesn't change its pieces."""
        inner = self.inner
        cuts = [0, *[k for k in range(1, len(word)) if word[k - 1:k + 1] not in inner], len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def spine(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """Parts at the left (0) or right (-1) end of a piece while it is built: part, when it appears, when it is used up."""
        if (piece, side) not in self._spines:
            out, part, end = [], piece, float("inf")
            while True:
                born = -self.scores[part] if len(part) > 1 and part in self.scores else float("-inf")
                out.append((part, born, end))
                if len(part) < 2:
                    break
                halves = next((part[:k], part[k:]) for k in self._cuts(part))
                part, end = halves[side], born
            self._spines[piece, side] = out
        return self._spines[piece, side]

    def _cuts(self, piece: str) -> list[int]:
        """Where the last merge joined the piece."""
        parts = list(piece)
        while len(parts) > 2:
            _, at = max((self.scores.get(a + b, float("-inf")), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return [len(parts[0])]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether the merges leave ``a`` and ``b`` as they are when one follows the other."""
        if not self.merges:
            return True
        if (a, b) not in self._apart:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            self._apart[a, b] = self._stay_apart(a, b)
        return self._apart[a, b]

    def _stay_apart(self, a: str, b: str) -> bool:
        if a not in self.ids or b not in self.ids:  # characters without a piece never merge
            return True
        for x, x_born, x_end in self.spine(a, -1):
            for y, y_born, y_end in self.spine(b, 0):
                if (score := self.scores.get(x + y)) is not None:
                    when = max(-score, x_born, y_born)
                    if when < x_end and when <= y_end:
                        return False
        return True

    def encode(self, word: str) -> list[int]:
        """The ids of ``word`` in a model of type BPE.

        At each position the longest piece that may follow the one before is
        taken. Where none fits, the last piece is given up for a shorter one. Each
        prefix has one encoding, so a position once given up is never tried again.
        """
        usable, sizes_at, apart, short = self.usable_ids, self.sizes.get, self._apart_ids, (3, 2, 1)
        if len(apart) > MOST_PAIRS:
            apart.clear()
        taken: list[tuple] = []  # start, id (-1: a character without a piece), and where to go on if it is given up
        given_up: set[int] = set()
        start, last, end = 0, -1, len(word)
        sizes, k = sizes_at(word[:4], short), 0
        while start < end:
            if k == len(sizes):
                given_up.add(start)
                start, _, sizes, k, last = taken.pop()
                continue
            stop = start + sizes[k]
            k += 1
            if stop > end or (piece := usable.get(word[start:stop], -1)) < 0 and stop > start + 1 or stop in given_up:
                continue
            if last >= 0 and piece >= 0:
                if (fits := apart.get(last << 24 | piece)) is None:
                    fits = apart[last << 24 | piece] = self._stay_apart(word[taken[-1][0]:start], word[start:stop])
                if not fits:
                    continue
            taken.append((start, piece, sizes, k, last))
            start, last = stop, piece
            sizes, k = sizes_at(word[start:start + 4], short), 0
        ids = [x[1] for x in taken]
        if -1 in ids:
            return [i for x in taken for i in ([x[1]] if x[1] >= 0 else self.fallback(word[x[0]]))]
        return ids


class PrefixTrie:
    """Encodings of words, worked out once for each shared prefix.

    A node holds the last piece of its prefix, the node before that piece, the
    number of ids and the score. The trie starts anew when it has ``most`` nodes.
    """

    def __init__(self, pieces: Pieces, most: int = 500_000) -> None:
        self.pieces, self.most = pieces, most
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}
        self.last, self.before, self.counts, self.scores = [""], [0], [0], [0.0]

    def insert(self, word: str) -> int:
        """The node of ``word``."""
        if len(self.last) > self.most:
            self.clear()
        path = [0]
        for end, character in enumerate(word, 1):
            key = path[-1] << 21 | ord(character)
            if (node := self.next.get(key)) is None:
                node = self.next[key] = self._add(word, end, path)
            path.append(node)
        return path[-1]

    def _add(self, word: str, end: int, path: list[int]) -> int:
        pieces, best = self.pieces, None
        usable, apart = pieces.usable, pieces.stay_apart
        for start in range(max(0, end - pieces.longest), end):
            if (piece := word[start:end]) in usable:
                before = path[start]
                if before and not apart(self.last[before], piece):
                    continue
                score = self.scores[before] + pieces.scores[piece]
                if best is None or score > best[0]:
                    best = score, piece, before, self.counts[before] + 1
                if pieces.merges:
                    break  # there is only one
        if best is None:
            character, before = word[end - 1], path[-1]
            best = self.scores[before] - 1e6, character, before, self.counts[before] + len(pieces.fallback(character))
        for values, value in zip((self.scores, self.last, self.before, self.counts), best):
            values.append(value)
        return len(self.last) - 1

    def encode(self, word: str) -> list[int]:
        """The ids of ``word``."""
        node, out = self.insert(word), []
        while node:
            piece = self.last[node]
            out.append([self.pieces.ids[piece]] if piece in self.pieces.ids else self.pieces.fallback(piece))
            node = self.before[node]
        return [i for ids in reversed(out) for i in ids]
