"""Spark session configuration, and helpers that distribute Python and Java code to executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfmark.sources import storage

# The operators salt the hottest keys themselves; adaptive query execution handles the remaining skew.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_session_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("shelfmark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not set explicitly.

    They are visible to other threads, so keep the block short and use only settings that are safe for other jobs.
    """
    with _session_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if it is not installed on the executors."""
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}-tasks.zip"
    submitted_as_archive = not package_dir.is_dir()
    with _session_lock:
        if submitted_as_archive or archive_name in spark._jsc.sc().listFiles().mkString(
            " "
        ):
            return
        modules = {
            file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
            for file in package_dir.rglob("*.py")
        }
        spark.sparkContext.addPyFile(
            _write_shared_archive(spark, archive_name, modules)
        )


def register_java_udf(
    spark: SparkSession,
    source: str,
    class_name: str,
    constructor_arg: int | JavaObject,
    return_schema: str,
) -> str:
    """Register a Java ``UDF1`` that produces a struct matching ``return_schema``, and return its SQL name.

    ``source`` is compiled with Spark's bundled Janino compiler, so no JDK or prebuilt JAR is needed. A session
    registers one function per integer ``constructor_arg``, but all object arguments share a single function.
    """
    udf_name = f"{class_name.replace('.', '_')}_{constructor_arg if isinstance(constructor_arg, int) else ''}"
    jvm = spark._jvm
    with _session_lock:
        if not spark.catalog.functionExists(udf_name):
            compiler = jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(source)
            if f"{class_name}.jar" not in spark._jsc.sc().listJars().mkString(" "):
                class_files = {
                    f"{name.replace('.', '/')}.class": bytecode
                    for name, bytecode in compiler.getBytecodes().items()
                }
                spark._jsc.addJar(
                    _write_shared_archive(spark, f"{class_name}.jar", class_files)
                )
            arguments = spark.sparkContext._gateway.new_array(jvm.Object, 1)
            arguments[0] = constructor_arg
            java_udf = (
                compiler.getClassLoader()
                .loadClass(class_name)
                .getConstructors()[0]
                .newInstance(arguments)
            )
            return_type = jvm.org.apache.spark.sql.types.StructType.fromDDL(
                return_schema
            )
            spark._jsparkSession.udf().register(udf_name, java_udf, return_type)
    return udf_name


def _write_shared_archive(
    spark: SparkSession, archive_name: str, files: Mapping[str, bytes]
) -> str:
    """Zip files into the shared scratch folder, and return the archive's path."""
    buffer = io.BytesIO()
    path = f"{storage.create_scratch_folder(spark, 'package')}/{archive_name}"
    with zipfile.ZipFile(buffer, "w") as archive:
        for file_name, content in files.items():
            archive.writestr(file_name, content)
    storage.write_file(spark, path, buffer.getvalue())
    return path
