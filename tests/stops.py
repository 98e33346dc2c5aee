"""Fault injection that fails jobs immediately before and after a write becomes visible."""

from collections import defaultdict
from collections.abc import Callable
from unittest.mock import patch

from viewrank.sources.files import HadoopFileSystem

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(job: Callable[[], object]) -> object:
    """Retry a job until it succeeds, injecting one failure before and one after each publish.

    Failures are limited to the first two paths published for each table or journal. Otherwise, a
    job that makes a new commit on every retry would never finish.
    """
    original_publish = HadoopFileSystem.publish
    failed_paths_by_site = defaultdict(set)

    def fail_once(path: str, phase: str) -> None:
        failed_paths = failed_paths_by_site[path.rpartition("/")[0], phase]
        if path not in failed_paths and len(failed_paths) < 2:
            failed_paths.add(path)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    def flaky_publish(
        fs: HadoopFileSystem, staging_path: str, target_path: str
    ) -> None:
        fail_once(target_path, "before")
        original_publish(fs, staging_path, target_path)
        fail_once(target_path, "after")

    with patch.object(HadoopFileSystem, "publish", flaky_publish):
        while True:
            try:
                result = job()
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert failed_paths_by_site
                return result
