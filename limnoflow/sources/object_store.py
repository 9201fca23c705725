"""Table locations, including S3-compatible object stores with a custom endpoint."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import SparkSession

_ANONYMOUS_PROVIDER = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
_URL_OPTIONS = {"endpoint_override", "scheme", "region"}


@dataclass(frozen=True)
class Location:
    """A Spark-readable path and the file system options required to access it."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, uri: str) -> Location:
        """Parse a plain path or a URI like ``s3://anonymous@bucket/key?endpoint_override=host``.

        The URI form follows Apache Arrow and may also specify a ``region`` and a ``scheme``.
        Its options are scoped to that bucket, so a job can read a public archive anonymously
        and write to a private bucket with the cluster's credentials.
        """
        url = urlsplit(uri)
        if url.scheme not in ("s3", "s3a") or not (url.username or url.query):
            return cls(uri.rstrip("/"))
        if url.password or url.username not in (None, "anonymous"):
            raise ValueError(
                "credentials belong in the cluster's settings, not in an address"
            )
        query = dict(parse_qsl(url.query))
        if unknown_options := query.keys() - _URL_OPTIONS:
            raise ValueError(
                f"unknown object store options: {', '.join(sorted(unknown_options))}"
            )

        bucket_options = {}
        if url.username:
            bucket_options["aws.credentials.provider"] = _ANONYMOUS_PROVIDER
        if endpoint := query.get("endpoint_override"):
            scheme = "" if "://" in endpoint else f"{query.get('scheme', 'https')}://"
            bucket_options["endpoint"] = scheme + endpoint
            bucket_options["path.style.access"] = "true"
        if region := query.get("region"):
            bucket_options["endpoint.region"] = region
        return cls(
            f"s3a://{url.hostname}{unquote(url.path).rstrip('/')}",
            {
                f"fs.s3a.bucket.{url.hostname}.{key}": value
                for key, value in bucket_options.items()
            },
        )


def configure_object_store(spark: SparkSession, uri: str) -> str:
    """Configure the session to access ``uri`` and return the path for readers and writers."""
    location = Location.parse(uri)
    for key, value in location.options.items():
        spark.conf.set(key, value)
    return location.path
