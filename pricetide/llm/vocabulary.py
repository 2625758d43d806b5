"""The tokens and merge rules of a byte-level BPE tokenizer, and exact merging by them."""

from __future__ import annotations

import heapq
import json
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricetide.llm.batches import (
    to_list_array,
    byte_view,
    concat_lists,
    lengths_to_offsets,
)

# Pre-tokens up to this many bytes are merged side by side in arrays; that takes time quadratic in their length.
_SHORT_PIECE_LENGTH = 48

# A text with every kind of place at which a tokenizer might look across the boundary between two words.
_PROBE_TEXT = "It's 12  o'clock,\n\n said \xa0 \tMüller .\r\nok.Yes,'s it's... "

# Letters that no normalizer combines with a neighbour. Most words are nothing but a space and some of these.
_LATIN1_LETTERS = "".join(
    letter for letter in map(chr, range(0x100)) if letter.isalpha()
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """For any two bytes, whether they can be the end of a white-space character."""
    endings = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *lead, last = space.encode()
        endings[lead[-1] if lead else slice(None), last] = True
    return endings


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the offsets of the texts in them.

    A text is cut before each space or line feed that follows something other than white space, so a word keeps the
    white space before it, and between an ASCII letter and a full stop or comma. No pre-token spans such a cut, and
    a word's ids do not depend on its neighbours.
    """
    data, text_starts = byte_view(texts)
    blanks = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[blanks] = ~_WHITESPACE_SUFFIX_TABLE[
        data.take(blanks - 2, mode="clip"), data.take(blanks - 1, mode="clip")
    ]
    marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_cut[marks] = np.isin(
        data.take(marks - 1, mode="clip"), list(string.ascii_letters.encode())
    )
    is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut)
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return words, np.searchsorted(cuts, text_starts)


class Vocabulary:
    """A tokenizer file of the ``tokenizers`` library, in a form that travels with tasks.

    That library supplies the file's normalizer, pre-tokenizer and decoder, so they agree with it on all of Unicode.
    A file whose ids cannot be found word by word is refused.
    """

    def __init__(self, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        model = settings["model"]
        added = settings["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        options += [re.search(r"\s|[A-Za-z][.,]", token["content"]) for token in added]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
            or any(options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        ids = tokenizer.get_vocab()
        word_end = model["end_of_word_suffix"] or ""
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(ids.values()) + 1)), pa.large_string()
        )
        self._special_ids = {token["content"]: token["id"] for token in added}
        longest_first = sorted(map(re.escape, self._special_ids), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        alphabet = ByteLevel.alphabet()
        self._symbol_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for symbol in alphabet:
            self._symbol_ids[:, ord(symbol)] = ids[symbol], ids[symbol + word_end]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array([ids[left + right] for left, right in merges])
        self._plain_word, self._plain_symbols = self._shortcut()

        tokenizer.no_padding()
        tokenizer.no_truncation()
        by_word = (
            self.encode_words(split_words(pa.array([_PROBE_TEXT]))[0].to_pylist())
            .flatten()
            .to_pylist()
        )
        if by_word != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
            raise ValueError(f"The tokens of {path} reach across words.")

    def encode_words(self, words: Sequence[str]) -> pa.LargeListArray:
        """The ids of each word: it is normalized and split into pre-tokens, and those are merged rank by rank."""
        pieces, offsets, special_at = [], [0], {}
        for word in words:
            if self._plain_word.fullmatch(word):
                pieces.append(word.translate(self._plain_symbols))
            else:
                for part in self._special.split(word):
                    if part in self._special_ids:
                        special_at[len(pieces)] = self._special_ids[part]
                    pieces += (
                        ["!"] if part in self._special_ids else self._pre_tokens(part)
                    )
            offsets.append(len(pieces))
        ids, starts = self._merge(pieces)
        # A special token has stood in as one symbol, which takes one id.
        ids[starts[list(special_at)]] = list(special_at.values())
        return concat_lists(
            to_list_array(ids.astype(np.int32), starts), np.array(offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, special tokens included. Null and unknown ids are skipped.

        The file's decoder builds the text; if it has none, the tokens are joined by one space.
        """
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if self._decoder is None:
            return pc.binary_join(
                to_list_array(tokens, offsets), pa.scalar(" ", pa.large_string())
            )
        return pa.array(
            [
                self._decoder.decode(of_text.as_py())
                for of_text in to_list_array(tokens, offsets)
            ],
            pa.string(),
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _shortcut(self) -> tuple[re.Pattern, dict[int, str]]:
        """The words that are one pre-token, and the symbols of each of their characters, as the library gives them.

        A tokenizer that splits runs of letters, say where their case changes, has no such words.
        """
        symbols = {
            ord(char): "".join(self._pre_tokens(char)) for char in f" {_LATIN1_LETTERS}"
        }
        probes = (_LATIN1_LETTERS, f" {_LATIN1_LETTERS[::-1]}", *_LATIN1_LETTERS)
        holds = all(
            self._pre_tokens(probe) == [probe.translate(symbols)] for probe in probes
        )
        holds &= not any(map(str.isalpha, self._special_ids))
        return re.compile(f" ?[{_LATIN1_LETTERS}]+" if holds else "(?!)"), symbols

    def _merge(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in a row, and their offsets. Merging works in place; -1 marks a freed slot."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = lengths_to_offsets(lengths)
        symbols = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ids = self._symbol_ids[0, symbols]
        lasts = starts[1:] - 1
        ids[lasts] = self._symbol_ids[1, symbols[lasts]]
        self._merge_short(ids, starts[:-1], lengths)
        if len(long := np.flatnonzero(lengths > _SHORT_PIECE_LENGTH)):
            ranks = dict(zip(self._ranks.tolist(), range(len(self._ranks))))
            for span in map(slice, starts[long], starts[long + 1]):
                ids[span] = self._merge_long(ids[span].tolist(), ranks)
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[starts]

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Pre-tokens of equal width are the rows of a matrix. Each takes its best merge and joins the next width."""
        places = np.zeros(0, np.int64)
        rows = np.zeros((0, _SHORT_PIECE_LENGTH), np.int64)
        for width in range(_SHORT_PIECE_LENGTH, 1, -1):
            columns = np.arange(width)
            joining = starts[lengths == width]
            places = np.concatenate([places, joining])
            rows = np.vstack([rows, ids[joining[:, None] + columns]])
            ids[joining[:, None] + columns] = -1
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks = self._ranks.get_indexer(pairs.ravel()).reshape(pairs.shape)
            at = ranks.view(np.uint64).argmin(axis=1)
            best = ranks[np.arange(len(at)), at]

            done = best < 0
            ids[places[done, None] + columns] = rows[done]
            places = places[~done]
            rows = rows[~done]
            at = at[~done]
            rows[np.arange(len(at)), at] = self._merged_ids[best[~done]]
            rows = rows[columns != at[:, None] + 1].reshape(-1, width - 1)
        ids[places] = rows[:, 0]

    def _merge_long(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        """The same merges, lowest rank and leftmost first, on a linked list with a heap."""
        before = list(range(-1, len(ids)))
        after = list(range(1, len(ids) + 1))
        queue = []

        def rank_at(left: int) -> int | None:
            return (
                ranks.get(ids[left] << 32 | ids[after[left]])
                if left >= 0 and after[left] < len(ids)
                else None
            )

        def offer(left: int) -> None:
            if (rank := rank_at(left)) is not None:
                heapq.heappush(queue, (rank, left))

        for left in range(len(ids)):
            offer(left)
        while queue:
            rank, left = heapq.heappop(queue)
            if rank == rank_at(left):
                right = after[left]
                ids[left], ids[right] = int(self._merged_ids[rank]), -1
                after[left], before[after[right]] = after[right], left
                offer(before[left])
                offer(left)
        return ids
