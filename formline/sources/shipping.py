"""Distribute this package to the executors so that it does not need to be installed on them."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from formline.sources.filesystem import FileSystem
from formline.sources.scratch import new_work_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipping_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def _publish_archive(
    spark: SparkSession, extension: str, members: dict[str, bytes]
) -> str:
    buffer = io.BytesIO()
    archive_path = f"{new_work_folder(spark, 'formline')}.{extension}"
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    FileSystem(spark, archive_path).publish(archive_path, buffer.getvalue())
    return archive_path


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's Python sources via shared storage, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_to:
            return
        source_paths = sorted(_PACKAGE_DIR.rglob("*.py"))
        members = {
            path.relative_to(_PACKAGE_DIR.parent).as_posix(): path.read_bytes()
            for path in source_paths
        }
        spark.sparkContext.addPyFile(_publish_archive(spark, "zip", members))
        _shipped_to.add(spark.sparkContext)


def register_java_function(
    spark: SparkSession, source_path: Path, return_type: DataType
) -> str:
    """Compile and register one of the package's Java UDFs, once per session. Return its SQL function name.

    Compilation uses Janino, which is bundled with Spark, so no node needs a JDK.
    """
    parts = source_path.relative_to(_PACKAGE_DIR.parent).with_suffix("").parts
    udf_name = "_".join(parts).lower()
    with _shipping_lock:
        if not spark.catalog.functionExists(udf_name):
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(source_path.read_text())
            classes = {
                f"{name.replace('.', '/')}.class": code
                for name, code in compiler.getBytecodes().items()
            }
            spark.sql(f'ADD JAR "{_publish_archive(spark, "jar", classes)}"')
            # ``registerJavaFunction`` relies on generic type arguments, which Janino does not emit.
            jvm_session = spark._jsparkSession
            java_udf = (
                jvm_session.sharedState()
                .jarClassLoader()
                .loadClass(".".join(parts))
                .newInstance()
            )
            jvm_session.udf().register(
                udf_name, java_udf, jvm_session.parseDataType(return_type.json())
            )
    return udf_name
