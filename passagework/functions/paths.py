"""Parse document paths and URIs. Matching is case-sensitive, with no trimming or decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_S3_URI_PATTERN = r"(?s)\As3a?://([^/]*)/?(.*)\z"


def is_remote(path: Column | str) -> Column:
    """Return whether the path is an ``s3://`` or ``s3a://`` URI. Never null."""
    return F.coalesce(F.regexp_like(path, F.lit(_S3_URI_PATTERN)), F.lit(False))


def bucket(path: Column | str, strict: bool = False) -> Column:
    """Extract the bucket from an S3 URI. Other paths return null, or raise if ``strict``."""
    return _extract_uri_part(path, 1, strict)


def object_key(path: Column | str, strict: bool = False) -> Column:
    """Extract the S3 object key, which may be empty. Other paths are handled as in ``bucket``."""
    return _extract_uri_part(path, 2, strict)


def _extract_uri_part(path: Column | str, group: int, strict: bool) -> Column:
    part = F.when(is_remote(path), F.regexp_extract(path, _S3_URI_PATTERN, group))
    if strict:
        return part.otherwise(
            F.raise_error(F.format_string("not an object address: %s", path))
        )
    return part


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def stem(path: Column | str) -> Column:
    """Return the base name without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")


def cluster_path(path: Column | str) -> Column:
    """Rewrite ``s3://`` URIs to the ``s3a://`` scheme used by Hadoop's connector."""
    return F.regexp_replace(path, r"\As3://", "s3a://")


def storage_path(path: Column | str) -> Column:
    """Rewrite ``s3a://`` URIs to the object store's native ``s3://`` scheme."""
    return F.regexp_replace(path, r"\As3a://", "s3://")
