"""Digests, keyed digests, canonical JSON and authenticated encryption.

Keys never enter a plan as literals: a ``KeyRing`` turns key bytes into a
one-row DataFrame whose columns (HMAC pads, AES key) are joined onto the
data, so ``explain()`` shows column references, not secrets.
"""

from __future__ import annotations

import _hashlib
import ctypes
import hashlib
import hmac
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

ZERO_SIGNATURE = "0" * 64
_BLOCK = 64  # SHA-256 block size in bytes


def sha256_hex(col: Column) -> Column:
    """Lowercase hex SHA-256 of a string's UTF-8 bytes or of binary."""
    return F.sha2(col, 256)


class ResumableSha256:
    """SHA-256 whose state can be taken out as bytes and continued in another process.

    ``hashlib`` cannot do that, so this calls the OpenSSL library that ``hashlib`` itself is linked to.
    """

    _STATE_BYTES = 112  # OpenSSL's SHA256_CTX: 28 words of 32 bits

    def __init__(self, state: bytes | None = None):
        self._ssl = ctypes.CDLL(getattr(_hashlib, "__file__", None))
        self._state = ctypes.create_string_buffer(state, self._STATE_BYTES) if state \
            else ctypes.create_string_buffer(self._STATE_BYTES)
        if not state:
            self._ssl.SHA256_Init(self._state)

    def update(self, data: bytes) -> None:
        self._ssl.SHA256_Update(self._state, data, ctypes.c_size_t(len(data)))

    def state(self) -> bytes:
        return self._state.raw

    def hexdigest(self) -> str:
        """The digest so far; hashing may go on afterwards."""
        copy, out = ctypes.create_string_buffer(self.state(), self._STATE_BYTES), ctypes.create_string_buffer(32)
        self._ssl.SHA256_Final(out, copy)
        return out.raw.hex()


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """RFC 2104 inner and outer pads for SHA-256."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex_col(message: Column, ipad: Column, opad: Column) -> Column:
    """HMAC-SHA256 as lowercase hex, built from two SHA-256 passes on the JVM."""
    msg = message.cast("binary")
    inner = F.unhex(F.sha2(F.concat(ipad, msg), 256))
    return F.sha2(F.concat(opad, inner), 256)


def hmac_sha256_hex(key: bytes, message: str | bytes) -> str:
    """Driver-side HMAC for small metadata (manifests, single audit records)."""
    data = message.encode("utf-8") if isinstance(message, str) else message
    return hmac.new(key, data, hashlib.sha256).hexdigest()


def canonical_json_text(obj) -> str:
    """Sorted keys, compact separators, non-ASCII kept, NaN refused."""
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False, default=str)


def canonical_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Compact JSON object of the given top-level columns with keys sorted, nulls kept."""
    names = sorted(columns or df.columns)
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


class KeyRing:
    """Named secret keys exposed to jobs as columns of a one-row DataFrame."""

    def __init__(self, keys: dict[str, bytes]):
        self._keys = dict(keys)

    @classmethod
    def from_text(cls, **keys: str) -> "KeyRing":
        return cls({name: value.encode("ascii") for name, value in keys.items()})

    @classmethod
    def from_file(cls, path: str) -> "KeyRing":
        """Load ``{"name": "ascii key text", ...}`` from a JSON key file."""
        with open(path, encoding="utf-8") as fh:
            return cls.from_text(**json.load(fh))

    def raw(self, name: str) -> bytes:
        return self._keys[name]

    def hmac_frame(self, spark: SparkSession, name: str, prefix: str = "_k") -> DataFrame:
        ipad, opad = hmac_pads(self._keys[name])
        schema = StructType([StructField(f"{prefix}_ipad", BinaryType(), False),
                             StructField(f"{prefix}_opad", BinaryType(), False)])
        return spark.createDataFrame([(bytearray(ipad), bytearray(opad))], schema)

    def aes_frame(self, spark: SparkSession, name: str, column: str = "_aes_key") -> DataFrame:
        key = self._keys[name]
        if len(key) not in (16, 24, 32):
            key = hashlib.sha256(key).digest()
        schema = StructType([StructField(column, BinaryType(), False)])
        return spark.createDataFrame([(bytearray(key),)], schema)

    def with_hmac(self, df: DataFrame, name: str, message: Column, out: str) -> DataFrame:
        """Add column ``out`` = hex HMAC-SHA256 of ``message`` under key ``name``."""
        keys = F.broadcast(self.hmac_frame(df.sparkSession, name, "_hk"))
        joined = df.crossJoin(keys)
        return joined.withColumn(
            out, hmac_sha256_hex_col(message, F.col("_hk_ipad"), F.col("_hk_opad"))
        ).drop("_hk_ipad", "_hk_opad")
