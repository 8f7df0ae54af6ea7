"""The review loops on images and on documents."""

from pyspark.sql import functions as F

from vigil.plans import images
from vigil.session import new_run_dir
from vigil.sources.tables import read_table


def test_image_cycle_registers_purges_and_continues(spark, sf01):
    root = new_run_dir(spark, "images")
    first = images.image_retrain_cycle(spark, sf01, root).first()
    rows = read_table(spark, sf01, "predictions").where("use_case = 'image'").count()
    newest = images.detection_map(spark, sf01).orderBy(F.desc("model_version")).first()
    assert first.triggered and first.purged + first.remaining == rows
    assert (first.map50, first.map75, first.map50_95) == (newest.map50, newest.map75, newest.map50_95)
    second = images.image_retrain_cycle(spark, sf01, root).first()
    assert (second.triggered, second.version, second.purged, second.remaining) == (False, None, 0, first.remaining)
    assert second.active_version == first.active_version
