"""Generate candidate PII segments and extract their segment-level features.

A candidate is a sequence of at most `MAX_TOKENS` tokens on one line that contains a PII hint: a
digit, an at sign or a bracketed "at". Lines without a hint have no candidates and aren't tokenised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from auditloom.llm.semi_markov import Segments
from auditloom.llm.words import combine_hashes

MAX_TOKENS = 16
FEATURE_SLOTS = 2**18

PII_HINT_REGEX = r"[0-9@]|[(\[]at[)\]]"

_PII_HINT_PATTERN = re.compile(PII_HINT_REGEX)
_TOKEN_PATTERN = re.compile(r"[(\[](?:at|dot|\.)[)\]]|[^\W_]+|\S")
_HEX_PATTERN = re.compile(r"[0-9a-fA-F]{1,4}")

_START_BATCH_SIZE = 4096

_FIELDS = "text start end spaced form shape word digits over_255 letters at dot".split()


class Tokens:
    """Tokens from the lines that contain a PII hint, with padding between lines.

    Each field is an array with one entry per token. `text` is the index of the source text, and
    `start` and `end` are the token's offsets within it.
    """

    def __init__(self, texts: Iterable[str]):
        padding = (0,) * len(_FIELDS)
        rows, cache = [padding] * 2, {}
        for text_index, text in enumerate(texts):
            for line_bounds in _find_candidate_lines(text):
                prev_end = -1
                for match in _TOKEN_PATTERN.finditer(text, *line_bounds):
                    token, (start, end) = match[0], match.span()
                    features = cache.get(token) or cache.setdefault(
                        token, _extract_token_features(token)
                    )
                    rows.append((text_index, start, end, start != prev_end, *features))
                    prev_end = end
                rows += [padding] * 2
        self.count = len(rows)
        columns = np.array(rows + [padding] * MAX_TOKENS, np.uint64).T
        self._fields = dict(zip(_FIELDS, columns))
        self.text, self.start, self.end = columns[:3].astype(np.int64)

    def segments(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size, ordered by start."""
        fields = self._fields
        hint_cumsum = np.cumsum(np.append(0, fields["digits"] + fields["at"] > 0))
        near_hint = (
            hint_cumsum[MAX_TOKENS : self.count + MAX_TOKENS]
            > hint_cumsum[: self.count]
        )
        starts = np.flatnonzero(near_hint & (fields["form"][: self.count] != 0))
        for offset in range(0, len(starts), _START_BATCH_SIZE):
            yield self._segments_from(
                starts[offset : offset + _START_BATCH_SIZE], hint_cumsum
            )

    def _segments_from(self, starts: np.ndarray, hint_cumsum: np.ndarray) -> Segments:
        form, shape, word, spaced = (
            self._fields[n] for n in ("form", "shape", "word", "spaced")
        )
        offsets = np.arange(MAX_TOKENS)
        window = starts[:, None] + offsets
        in_line = np.logical_and.accumulate(form[window] != 0, axis=1)
        is_valid = in_line & (hint_cumsum[window + 1] > hint_cumsum[starts, None])
        first = np.broadcast_to(starts[:, None], window.shape)[is_valid]
        last = window[is_valid]
        gaps = spaced[window] * (offsets > 0)

        def sum_segments(values: np.ndarray, cap: int = 2**64 - 1) -> np.ndarray:
            return np.minimum(np.cumsum(values, axis=1)[is_valid], cap)

        def hash_segments(values: np.ndarray) -> np.ndarray:
            return sum_segments(
                combine_hashes(values[window], gaps + 2 * offsets.astype(np.uint64))
            )

        n_digits = sum_segments(self._fields["digits"][window], 24)
        n_words, n_at_signs, n_dots, n_over_255 = (
            sum_segments(self._fields[name][window], 4)
            for name in ("letters", "at", "dot", "over_255")
        )
        has_letters = np.minimum(n_words, 1)
        features = [
            (hash_segments(shape),),
            (hash_segments(form),),
            (n_digits, has_letters, n_at_signs),
            (n_digits, has_letters, shape[first], shape[last]),
            ((last - first).astype(np.uint64), has_letters),
            (n_at_signs, n_dots, sum_segments(gaps, 5), has_letters),
            (n_dots, n_over_255, has_letters),
            (form[first - 1], spaced[first], form[first]),
            (form[first - 2], spaced[first - 1], form[first - 1], spaced[first]),
            (form[last], spaced[last + 1], form[last + 1]),
            (spaced[last + 1], form[last + 1], spaced[last + 2], form[last + 2]),
            (form[first], form[last]),
            (word[first - 1],),
            (word[last], n_at_signs),
        ]
        slots = np.empty((len(first), len(features)), np.int32)
        for feature_index, parts in enumerate(features):
            feature_hash = np.full(len(first), feature_index + 1, np.uint64)
            for part in parts:
                feature_hash = combine_hashes(feature_hash, part)
            slots[:, feature_index] = feature_hash % FEATURE_SLOTS
        return Segments(first, last + 1, slots)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while hint := _PII_HINT_PATTERN.search(text, end):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.end())
        end = len(text) if end < 0 else end
        yield start, end


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's hashed coarse form, finer shape and word, then its digit count and flags."""
    n_digits = sum("0" <= character <= "9" for character in token)
    is_number = n_digits == len(token)
    if is_number:
        form, shape = "0", f"0{min(n_digits, 24)}"
    elif token.isalnum():
        form = "a"
        shape = "hex" if n_digits and _HEX_PATTERN.fullmatch(token) else "a"
    else:
        form = shape = f"[{token[1:-1]}]" if len(token) > 1 else token
    string_features = (form, shape, form if n_digits else token.lower())
    return (
        *(
            zlib.crc32(feature.encode(errors="replace")) + 1
            for feature in string_features
        ),
        n_digits,
        is_number and (n_digits > 3 or int(token) > 255),
        form == "a",
        form in ("@", "[at]"),
        form in (".", "[.]", "[dot]"),
    )
