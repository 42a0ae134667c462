"""The files of a tokenized corpus, as tasks and training jobs read and write them.

- `tokens-*.bin`: raw little-endian token ids, document after document in the order of their ids.
- `index-*.mph`: for the keys that hash to it, a minimal perfect hash and then one `SLOT` per key.
- `catalog/`: the keys as Parquet, since a perfect hash does not store them.
- `manifest.json`: the type of the ids, the shards in order, and the index files. It is written
  last. Files that it does not name stem from failed tasks and mean nothing.

A key is a `doc_id` with a `copy` number, which counts the rows of that id from 0.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from peerrank.llm.perfect_hash import PerfectHash

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i4"), ("shard", "<i4")]
)

_MAX_LOADED_INDEXES = 1024


def format_key(doc_id: int | None, copy: int) -> str:
    """The text that is hashed for a key."""
    return f"{'' if doc_id is None else doc_id}/{copy}"


def create_unique_file(
    folder: str, stem: str, extension: str
) -> tuple[str, pa.NativeFile]:
    """Create a file under a name of its own, so that attempts at one task never meet."""
    files, path = _resolve_file_system(folder)
    name = f"{stem}-{uuid.uuid4().hex[:12]}.{extension}"
    files.create_dir(path)
    return name, files.open_output_stream(f"{path}/{name}")


def write_index(folder: str, part: int, records: pa.Table) -> str:
    """Write the index file for rows of `key`, `offset`, `n_tokens` and `shard`."""
    keys = _hash_keys(records["key"].to_pylist())
    function = PerfectHash.build(keys)
    table = np.zeros(len(keys), SLOT_DTYPE)
    slots = function.slots(keys)
    table["fingerprint"][slots] = keys[:, 0]
    for field in SLOT_DTYPE.names[1:]:
        table[field][slots] = records[field].to_numpy()
    name, file = create_unique_file(folder, f"index-{part:05}", "mph")
    with file:
        file.write(function.to_bytes() + table.tobytes())
    return name


class TokenCorpusReader:
    """Keyed access to a written corpus: one read for a key's slot, and one for its ids."""

    def __init__(self, folder: str) -> None:
        self._files, self._path = _resolve_file_system(folder)
        with self._files.open_input_stream(f"{self._path}/{MANIFEST_FILE}") as file:
            manifest = json.load(file)
        self.id_type = np.dtype(manifest["id_type"])
        self.shards = manifest["shards"]
        self.indexes = manifest["indexes"]
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """The ids of one document, or None if it was not written."""
        key = format_key(doc_id, copy)
        is_known, slots = self.locate(
            zlib.crc32(key.encode()) % len(self.indexes), [key]
        )
        if not is_known[0]:
            return None
        with self.open_shard(slots["shard"][0]) as file:
            return self.read_ids(
                file, int(slots["offset"][0]), int(slots["n_tokens"][0])
            )

    def locate(self, part: int, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys the index file `part` knows, and the slots of those."""
        if self.indexes[part] is None:
            return np.zeros(len(keys), bool), np.zeros(0, SLOT_DTYPE)
        hashes = _hash_keys(keys)
        with self._files.open_input_file(f"{self._path}/{self.indexes[part]}") as file:
            if part not in self._functions:
                if len(self._functions) >= _MAX_LOADED_INDEXES:
                    self._functions.clear()
                self._functions[part] = PerfectHash.read(file), file.tell()
            function, table_start = self._functions[part]
            places = np.maximum(function.slots(hashes), 0)
            first = int(places.min())
            count = int(np.ptp(places)) + 1
            stretch = file.read_at(
                count * SLOT_DTYPE.itemsize, table_start + first * SLOT_DTYPE.itemsize
            )
        slots = np.frombuffer(stretch, SLOT_DTYPE)[places - first]
        # An unknown key lands in some slot too, and only the fingerprint gives it away.
        is_known = slots["fingerprint"] == hashes[:, 0]
        return is_known, slots[is_known]

    def open_shard(self, shard: int) -> pa.NativeFile:
        """A shard's file, for `read_ids`."""
        return self._files.open_input_file(f"{self._path}/{self.shards[shard]['file']}")

    def read_ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """The ids at a place in an open shard."""
        width = self.id_type.itemsize
        return np.frombuffer(
            file.read_at(n_tokens * width, offset * width), self.id_type, n_tokens
        )


def _hash_keys(keys: Sequence[str]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.rstrip("/").replace("s3a://", "s3://", 1))
