"""Small test corpora. All text is synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ ß".split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Added to every table to test for name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score label weight fingerprint first given row pool length offset ids secrets host path rule "
    "wrapper window text_key n_words shard start content vectors occurrence sequence_id"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([*" " * 9, ", ", ".\n"]) for word in words).strip()


def make_edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Build null, empty, blank, Unicode and very long texts, duplicate rows/IDs and a null ID."""
    unicode_text = "İ\N{KELVIN SIGN} ſ ß 😀\x00 é\x1c\x85"
    texts = [None, "", " \t\n", "one", "Two WORDS", unicode_text, "x" * 70_000]
    rows = list(enumerate([*texts, generate_text(1, 220_000)], first_id))
    duplicate_row = (first_id + 20, generate_text(2, 40))
    duplicate_id = first_id + 21
    rows += [
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text(3, 40)),
        (duplicate_id, generate_text(4, 40)),
    ]
    return [*rows, (None, generate_text(5, 40))]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write Parquet tables to `data_dir`. Omitted tables are empty and missing values are null."""
    for name, schema in SCHEMAS.items():
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        rows = [dict(zip(schema, row)) | extra_columns for row in tables.get(name, [])]
        arrow_schema = pa.schema(
            schema | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    """Encode the full text with the `tokenizers` library and append `eos_token_id`."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
