"""Custom exceptions raised by the library."""

from collections.abc import Iterable, Mapping


class TierforgeError(Exception):
    """Base class for the library's exceptions."""


class ConfigError(TierforgeError):
    """A config or input is invalid. Lists every problem found, not just the first."""

    def __init__(self, problems: Iterable[str]):
        self.problems = list(problems)
        super().__init__("; ".join(self.problems))


class ExpectationFailed(TierforgeError):
    """Rows violated an expectation whose action is ``fail``, so the update was not published."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"'{name}' by {count} row(s)" for name, count in self.violations.items()
        )
        super().__init__(f"expectation broken: {summary}")


class WriteRefused(TierforgeError):
    """A write would have overwritten data that it is not allowed to replace."""


class WriteConflict(TierforgeError):
    """A concurrent writer modified a table while an update was being prepared."""


class PipelineFailed(TierforgeError):
    """One or more layers failed in a run. Their run log and alert rows are written before this is raised."""

    def __init__(self, run_group_id: str, failures: Mapping[str, Exception]):
        self.run_group_id = run_group_id
        self.failures = dict(failures)
        super().__init__(
            f"run {run_group_id} failed in layer(s): {', '.join(self.failures)}"
        )
