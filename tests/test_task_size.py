"""The shop's queries use more tasks for a longer log, and session starts need no fixed time buckets."""

import random
from functools import partial

import pytest

from eventlens.operators.windows import session_starts
from eventlens.plans import profiles, shoppers, traffic
from eventlens.sources.tables import SCHEMAS, task_count


@pytest.mark.parametrize("module,name", [
    (profiles, "user_daily_profile"),
    (shoppers, "shop_visits"),
    (traffic, "behavior_log_dedup"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_tasks_follow_the_length_of_the_log(spark, tmp_path, monkeypatch, module, name):
    log = spark.range(20_000).selectExpr("id % 3000 AS user_id", "id AS item_id", "CAST(id % 9 AS int) AS category_id",
                                         "'pv' AS behavior", "id * 60 AS ts_s")
    log.write.parquet(f"{tmp_path}/user_behavior.parquet")
    for other in ("login_log", "app_marketing"):
        spark.createDataFrame([], SCHEMAS[other]).write.parquet(f"{tmp_path}/{other}.parquet")
    monkeypatch.setattr(module, "task_count", partial(task_count, rows=1000))
    context = spark.sparkContext
    context.setJobGroup(name, name)
    try:
        getattr(module, name)(spark, str(tmp_path)).write.format("noop").mode("overwrite").save()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(name) for s in status.getJobInfo(job).stageIds}
    assert 20 in {info.numTasks for s in stages if (info := status.getStageInfo(s))}


@pytest.mark.parametrize("gap", [0, 7, 1800, 5000])
@pytest.mark.parametrize("tasks", [None, 3])
def test_session_starts_for_any_gap(spark, gap, tasks):
    rnd = random.Random(gap)
    rows = [(rnd.choice(["a", "a", "b", None]), rnd.randrange(-40, 40) * max(gap, 1) // 2 + rnd.randrange(3)) for _ in range(60)]
    expected, last = [], {}
    for k, t in sorted(rows, key=lambda r: r[1]):
        start = last[k][1] if k in last and t - last[k][0] <= gap else t
        last[k] = (t, start)
        expected.append((k, t, start))
    got = session_starts(spark.createDataFrame(rows, "k string, t long"), "k", "t", gap, tasks)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_shop_visits_read_and_deal_the_log_once(spark, tmp_path):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 2, None]), 5, 5, rnd.choice(["pv", "buy", "PV", None]), rnd.choice([None, rnd.randrange(-50, 50) * 900]))
            for _ in range(150)]
    spark.createDataFrame(rows + rows[:40], SCHEMAS["user_behavior"]).write.parquet(f"{tmp_path}/user_behavior.parquet")
    expected, last = {}, {}
    for user, _, _, behavior, t in sorted((r for r in rows + rows[:40] if r[4] is not None), key=lambda r: r[4]):
        start = last[user][1] if user in last and t - last[user][0] <= 1800 else t
        last[user] = (t, start)
        _, n, views, bought = expected.get((user, start), (t, 0, 0, 0))
        expected[user, start] = (t, n + 1, views + (behavior == "pv"), bought + (behavior == "buy"))
    visits = shoppers.shop_visits(spark, str(tmp_path))
    got = {(v.user_id, v.visit_start.timestamp()): (v.visit_end.timestamp(), v.event_count, v.page_views, v.purchases)
           for v in visits.collect()}
    assert got == expected
    plan = visits._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "Join" not in plan
