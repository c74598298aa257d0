"""Decode nested encodings in a text while tracking each character's source position.

Decoded bytes are stored as Latin-1 characters (U+0000 to U+00FF), so text and binary layers can be
searched the same way.
"""

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard

Span = tuple[int, int]

MAX_DECODED_CHARS = 32 << 20
MAX_EXPANSION_RATIO = 8

# The shortest secret is 12 bytes, which encodes to 16 base64 characters.
BASE64_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
ESCAPE_PATTERNS = {
    "url": r"%([0-9A-Fa-f]{2})",
    "unicode": (
        r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}"
        r"|\\x([0-9A-Fa-f]{2})|U\+([0-9A-Fa-f]{4}) ?|&#[xX]([0-9A-Fa-f]{1,6});"
        r"|&#(?P<decimal>[0-9]{1,7});"
    ),
    "quoted": r"""\\(?P<itself>["'/\\])""",
}
UTF16_PATTERN = r"(?:[\t-~]\x00){11,}[\t-~]?"
# Magic bytes for each compression format.
STREAM_PATTERNS = {
    "gzip": r"\x1f\x8b\x08",
    "zlib": r"\x78[\x01\x5e\x9c\xda]",
    "bzip2": r"BZh[1-9]1AY&SY",
    "xz": r"\xfd7zXZ\x00",
    "zstd": r"\x28\xb5\x2f\xfd",
}
# A text that matches none of these has nothing to decode.
ENCODED_PATTERNS = (
    BASE64_PATTERN,
    *ESCAPE_PATTERNS.values(),
    UTF16_PATTERN,
    *STREAM_PATTERNS.values(),
)

_BASE64 = re.compile(BASE64_PATTERN)
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+"
)
_LINE_BREAK = re.compile(r"\r?\n")
_LINE = re.compile(r".+")
_PLUS = re.compile(r"\+")
_ESCAPES = {name: re.compile(pattern) for name, pattern in ESCAPE_PATTERNS.items()}
_UTF16 = re.compile(UTF16_PATTERN)
_STREAM = re.compile(
    "|".join(f"(?P<{name}>{magic})" for name, magic in STREAM_PATTERNS.items())
)
_TEXT_OR_STREAM = re.compile(
    "|".join([r"[\t-~]{12}", UTF16_PATTERN, *STREAM_PATTERNS.values()])
)
_INPUT_CHUNK_BYTES = 256


@dataclass(frozen=True)
class Layer:
    """The original text, or content decoded with `encoding` from the `extent` of its parent.

    `locate` maps a span of this layer to a span of its parent. A layer is `opaque` if it was too
    large to decompress, in which case its text is empty. The text of a `parent` is also cleared,
    so a deeply nested layer does not keep its ancestors' texts in memory.
    """

    text: str
    parent: "Layer | None" = None
    encoding: str = ""
    extent: Span = (0, 0)
    locate: Callable[[int, int], Span] | None = None
    opaque: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its source span in the original text."""
        for layer in self.lineage():
            start, end = layer.locate(start, end) if layer.locate else layer.extent
        return start, end

    def encodings(self) -> list[str]:
        """Return this layer's encoding chain, outermost first."""
        return [layer.encoding for layer in self.lineage()][::-1]

    def lineage(self) -> Iterator["Layer"]:
        """Yield this layer and its ancestors, excluding the root layer."""
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


Decoder = Callable[[Layer, int], Iterator[Layer]]


def escape_layers(layer: Layer, room: int) -> Iterator[Layer]:
    """Unescape each line that contains escape sequences, since a secret may be partially escaped.

    Lines are kept whole because a secret or escaped stream can extend any distance from an escape.
    Lines with URL escapes are also decoded as form data, where a plus sign represents a space.
    """
    for encoding, pattern in _ESCAPES.items():
        for line in _LINE.finditer(layer.text) if pattern.search(layer.text) else ():
            if pattern.search(line[0]):
                yield _replace_matches(
                    layer, encoding, line.span(), pattern, _decode_escape
                )
                if encoding == "url" and "+" in line[0]:
                    yield _replace_matches(
                        layer, "form", line.span(), _PLUS, lambda _: " "
                    )


def base64_layers(layer: Layer, room: int) -> Iterator[Layer]:
    """Decode standard and URL-safe base64.

    All four alignments are tried because a match may start with an unencoded word.
    """
    for match in _WRAPPED_BASE64.finditer(layer.text):
        yield _replace_matches(layer, "lines", match.span(), _LINE_BREAK, lambda _: "")
    for match in _BASE64.finditer(layer.text):
        for start in range(match.start(), min(match.start() + 4, match.end() - 15)):
            encoded = layer.text[start : match.end() - ((match.end() - start) % 4 == 1)]
            text = base64.urlsafe_b64decode(encoded + "==").decode("latin-1")
            if _TEXT_OR_STREAM.search(text):
                yield Layer(
                    text,
                    layer,
                    "base64",
                    match.span(),
                    _make_span_mapper(start, match.end(), 4, 3),
                )


def utf16_layers(layer: Layer, room: int) -> Iterator[Layer]:
    """Decode UTF-16 sequences of ASCII characters in either byte order."""
    for match in _UTF16.finditer(layer.text) if "\x00" in layer.text else ():
        yield Layer(
            match[0][::2],
            layer,
            "utf16",
            match.span(),
            _make_span_mapper(*match.span(), 2, 1),
        )


def compressed_layers(layer: Layer, room: int) -> Iterator[Layer]:
    """Decompress embedded streams up to the first error. Any span maps to the whole stream."""
    for magic in _STREAM.finditer(layer.text):
        decompressor = _create_decompressor(magic.lastgroup)
        content = bytearray()
        end = magic.start()
        try:
            while (
                not decompressor.eof and end < len(layer.text) and len(content) <= room
            ):
                chunk = layer.text[end : end + _INPUT_CHUNK_BYTES].encode(
                    "latin-1", "replace"
                )
                # Zstandard accepts no output limit, but a chunk yields at most 64 blocks of 128 KB.
                limit_args = (
                    [] if magic.lastgroup == "zstd" else [room + 1 - len(content)]
                )
                content += decompressor.decompress(chunk, *limit_args)
                end += len(chunk) - len(decompressor.unused_data)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            pass
        if content:
            yield Layer(
                content.decode("latin-1"), layer, magic.lastgroup, (magic.start(), end)
            )


DECODERS = (escape_layers, base64_layers, utf16_layers, compressed_layers)


def decode_layers(
    text: str,
    max_chars: int = MAX_DECODED_CHARS,
    decoders: tuple[Decoder, ...] = DECODERS,
) -> Iterator[Layer]:
    """Yield the text and every nested layer, at any depth, in breadth-first order.

    Layers are deduplicated by content and source span. This breaks cycles and merges encodings
    that can be decoded in either order. To guard against decompression bombs, compressed streams
    share an output budget of `max_chars` plus `MAX_EXPANSION_RATIO` times the input length.
    Streams that would exceed it are yielded as opaque layers rather than silently skipped. No other
    decoder expands its input, so the others run until they produce no new content.
    """
    remaining_budget = limit = max_chars + MAX_EXPANSION_RATIO * len(text)
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        # Pass the full limit so a revisited stream decodes identically and is not counted twice.
        for child in (child for decode in decoders for child in decode(layer, limit)):
            digest = hashlib.blake2b(
                child.text.encode("utf-8", "surrogatepass")
            ).digest()
            dedup_key = digest, layer.origin(*child.extent)
            if dedup_key in seen or child.text == text:
                continue
            seen.add(dedup_key)
            parent = replace(layer, text="")
            decompressed_size = (
                len(child.text) if child.encoding in STREAM_PATTERNS else 0
            )
            if decompressed_size > remaining_budget:
                yield Layer("", parent, child.encoding, child.extent, opaque=True)
            else:
                remaining_budget -= decompressed_size
                worklist.append(replace(child, parent=parent))


def _replace_matches(
    layer: Layer,
    encoding: str,
    extent: Span,
    pattern: re.Pattern,
    repl: Callable[[re.Match], str],
) -> Layer:
    """Build a child layer from `extent`, replacing each match with at most one character."""
    parts, boundaries, shifts, length, position = [], [], [], 0, extent[0]
    for match in pattern.finditer(layer.text, *extent):
        parts += [layer.text[position : match.start()], repl(match)]
        length += len(parts[-2]) + len(parts[-1])
        position = match.end()
        boundaries.append(length)
        shifts.append(position - length)
    parts.append(layer.text[position : extent[1]])
    boundaries, shifts = np.array(boundaries), np.array([extent[0], *shifts])

    def map_span(start: int, end: int) -> Span:
        start_shift, end_shift = shifts[
            np.searchsorted(boundaries, [start, end], "right")
        ].tolist()
        return start + start_shift, end + end_shift

    return Layer("".join(parts), layer, encoding, extent, map_span)


def _decode_escape(escape: re.Match) -> str:
    if escape.lastgroup == "itself":
        return escape["itself"]
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    return chr(code_point) if code_point <= 0x10FFFF else "�"


def _make_span_mapper(
    source_start: int, source_end: int, encoded_width: int, decoded_width: int
) -> Callable[[int, int], Span]:
    def map_span(start: int, end: int) -> Span:
        encoded_end = -(-end * encoded_width // decoded_width)
        return source_start + start * encoded_width // decoded_width, min(
            source_start + encoded_end, source_end
        )

    return map_span


def _create_decompressor(encoding: str):
    if encoding == "bzip2":
        return bz2.BZ2Decompressor()
    if encoding == "xz":
        return lzma.LZMADecompressor(lzma.FORMAT_XZ, memlimit=256 << 20)
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    return zlib.decompressobj(zlib.MAX_WBITS | 32)
