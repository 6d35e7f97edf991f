"""S3-compatible object storage.

Any reader or writer accepts an ``s3a://bucket/key`` path once the Hadoop S3A
connector is on the class path and configured.  :func:`s3a_settings` builds the
configuration from caller-given values: endpoint, credentials, path-style
access and TLS (on unless turned off explicitly).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def s3a_settings(endpoint: str, access_key: str, secret_key: str,
                 path_style: bool = True, tls: bool = True) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for a session builder."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if tls else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def apply_s3a_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply S3A settings to a running session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in settings.items():
        conf.set(key.removeprefix("spark.hadoop."), value)
