"""Land a topic piece by piece and replay a stream over it with a restart."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.plans import topic
from roadpulse.sources import tables
from roadpulse.streaming import jobs

PIECES = 4
ONCE = {"availableNow": True}


def cut(spark, root, folder):
    """The topic of ``root`` as PIECES folders in arrival order."""
    msgs = tables.traffic_messages(spark, root, ["msg_offset", "msg_partition", "topic", "publish_ts", "msg_key", "value"])
    ranked = msgs.withColumn("_piece", F.ntile(PIECES).over(Window.orderBy(*topic.ARRIVAL_ORDER))).cache()
    paths = [f"{folder}/piece-{i}" for i in range(1, PIECES + 1)]
    for i, path in enumerate(paths, 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
    return paths


def land(paths, folder, upto):
    """Move the first ``upto`` pieces into the watched folder, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, src in enumerate(paths[:upto]):
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = os.path.join(folder, f"piece-{i}-{name}")
                if not os.path.exists(dst):
                    with open(os.path.join(src, name), "rb") as a, open(dst + ".tmp", "wb") as b:
                        b.write(a.read())
                    os.rename(dst + ".tmp", dst)
                    time.sleep(0.05)


def replay(spark, tmp_path, paths, start):
    """Run a stream over two pieces, stop, land the rest and restart from the checkpoint."""
    folder = str(tmp_path / "topic")
    land(paths, folder, 2)
    q = start(jobs.read_topic(spark, folder, max_files_per_trigger=1), tmp_path)
    q.awaitTermination()
    land(paths, folder, PIECES)
    q = start(jobs.read_topic(spark, folder, max_files_per_trigger=1), tmp_path)
    q.awaitTermination()
    assert q.exception() is None
