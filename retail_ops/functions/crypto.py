"""Column-level decryption of protected customer fields.

Ciphertext is AES-256-GCM laid out as a 12-byte IV, the ciphertext and a
16-byte tag, which is the layout of Spark's ``aes_encrypt(..., 'GCM')``.
Keys always travel as DataFrame columns, never as literals, so they do not
show up in query plans or logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def decrypt_text(cipher: Column, key: Column, aad: Column, on_error: str = "fail") -> Column:
    """Decrypt ``cipher`` with ``key`` and associated data ``aad`` to UTF-8 text.

    Null ciphertext gives null.  With ``on_error='fail'`` (the default) a
    value that does not authenticate fails the job; with ``on_error='null'``
    it becomes null.
    """
    aad_bin = aad.cast("binary")
    if on_error == "null":
        plain = F.try_aes_decrypt(cipher, key, F.lit("GCM"), F.lit("DEFAULT"), aad_bin)
    elif on_error == "fail":
        plain = F.aes_decrypt(cipher, key, F.lit("GCM"), F.lit("DEFAULT"), aad_bin)
    else:
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    return plain.cast("string")


def encrypt_text(plain: Column, key: Column, aad: Column) -> Column:
    """Inverse of :func:`decrypt_text`, with a random IV per value."""
    return F.aes_encrypt(plain.cast("binary"), key, F.lit("GCM"), F.lit("DEFAULT"),
                         F.unhex(F.lit("")), aad.cast("binary"))


def pad_national_id(document: Column, document_type: Column) -> Column:
    """Left-pad a short DNI with zeros to eight characters.

    Only when the type is exactly ``DNI`` and the untrimmed text is shorter
    than 8 characters: the text, with surrounding spaces removed, is
    prefixed by ``00000000`` and the last 8 characters are kept.  Anything
    else is returned unchanged, spaces included.
    """
    padded = F.right(F.concat(F.lit("00000000"), F.trim(document)), F.lit(8))
    return F.when((document_type == "DNI") & (F.length(document) < 8), padded).otherwise(document)
