"""File format of a tokenised corpus, and a reader for training jobs.

Shards contain only fixed-length sequences, so a slot's file and byte offset can be computed from
its number. The manifest is written last and marks the corpus as complete.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyarrow.fs import FileSystem

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The token count and storage layout of a corpus."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    key: int
    vocabulary: str
    dtype: str
    end_id: int
    pad_id: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        """Read the manifest of a complete corpus. `folder` is a URI or an absolute path."""
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{path}/{MANIFEST}") as stream:
            return cls(**json.load(stream))

    def write(self, folder: str) -> None:
        """Write the manifest, marking the corpus as complete."""
        publish(folder, MANIFEST, json.dumps(asdict(self), indent=2).encode())


def shard_name(shard: int) -> str:
    """Return a shard's file name within the corpus folder."""
    return f"shard-{shard:08d}.bin"


def publish(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically by writing to a unique temporary path and renaming it.

    Task retries are idempotent because they write the same bytes.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{name}")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. To resume, set `first_slot` to the number already read."""
    manifest, (file_system, path) = Manifest.read(folder), _resolve_filesystem(folder)
    slot = first_slot
    while slot < manifest.n_sequences:
        shard, row = divmod(slot, manifest.shard_sequences)
        stop_slot = min((shard + 1) * manifest.shard_sequences, manifest.n_sequences)
        with file_system.open_input_file(f"{path}/{shard_name(shard)}") as file:
            content = file.read_at(
                (stop_slot - slot) * manifest.stride, row * manifest.stride
            )
        yield from np.frombuffer(content, manifest.dtype).reshape(stop_slot - slot, -1)
        slot = stop_slot


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(str(folder).replace("s3a://", "s3://", 1))
