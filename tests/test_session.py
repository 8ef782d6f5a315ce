"""Work folders and the package shipped to executors."""

import io
import zipfile

from reviewlens import session


def test_job_folders_are_fresh_per_run(spark):
    a = session.job_dir(spark, "job", "/data/x")
    b = session.job_dir(spark, "job", "/data/x")
    assert a != b and a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]
    assert a.startswith(session.shared_dir(spark))


def test_package_zip_holds_every_module():
    tag, data = session._package_zip()
    names = zipfile.ZipFile(io.BytesIO(data)).namelist()
    assert "reviewlens/__init__.py" in names and "reviewlens/operators/tagger.py" in names
    assert tag == session._package_zip()[0]


def test_shipping_is_idempotent(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED
