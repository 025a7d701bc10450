"""Test launching a Spark application with event logging alongside the active session."""

import shlex
import threading
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from lakegauge.plans.logged import run_with_event_log


@pytest.fixture
def cluster(spark, monkeypatch) -> Mock:
    """Mock the JVM SparkContext to capture executor requests instead of sending them to a master."""
    context = Mock(wraps=spark._jsc)
    context.sc.return_value = Mock()
    monkeypatch.setattr(spark, "_jsc", context)
    return context.sc.return_value


def test_standalone_executors_are_released_and_reacquired_even_if_application_fails(
    spark, cluster, monkeypatch, tmp_path
):
    # Dummy master URL; nothing connects to it.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://master.invalid:7077")
    executors_released = threading.Event()
    cluster.killExecutors.side_effect = lambda executors: executors_released.set()

    def fake_run(*args, **kwargs) -> None:
        assert (
            executors_released.wait(10)
            and cluster.requestTotalExecutors.call_args.args[0] == 0
        )
        raise RuntimeError("the job failed")

    with patch("subprocess.run", fake_run), pytest.raises(
        RuntimeError, match="the job failed"
    ):
        run_with_event_log(spark, "job", str(tmp_path), ["extract"])
    assert cluster.requestTotalExecutors.call_args.args[0] == 2**31 - 1


def test_application_inherits_driver_host_and_non_standalone_master_keeps_executors(
    spark, cluster, tmp_path
):
    def fake_run(command, env, check) -> None:
        submit_args = shlex.split(env["PYSPARK_SUBMIT_ARGS"])
        properties = Path(
            submit_args[submit_args.index("--properties-file") + 1]
        ).read_text()
        assert (
            "spark.driver.host=" in properties
            and "spark.driver.memory" not in properties
        )

    with patch("subprocess.run", fake_run):
        run_with_event_log(spark, "job", str(tmp_path), ["extract"])
    assert not cluster.mock_calls
