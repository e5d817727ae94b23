"""Fixed values shared by the log jobs.

Reports and the generator share these values, so that generated logs and
the reports over them agree.
"""

# Default search pattern: five to fifteen three-character units, each either
# [a-c][e-g][0-3] or [A-Z][5-9][f-w]. Java regex dialect, searched anywhere.
PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# The four levels the reports treat as standard, in the order the generator
# settings list them.
STANDARD_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")

# Level names a generator run request must define, in the order it checks them.
GENERATOR_LEVEL_NAMES = ("info", "error", "warn", "debug")

# Generator defaults for settings a run request leaves unset.
DEFAULT_MIN_STRING = 10
DEFAULT_MAX_STRING = 50
DEFAULT_PERIOD_MS = 1000
DEFAULT_FREQUENCY = 0.05
DEFAULT_MAX_COUNT = 0
DEFAULT_DURATION_MINUTES = 0

# Thread and logger names written on generated records.
GENERATOR_THREAD = "generator"
GENERATOR_LOGGER = "loglens.Generator"

# Line layouts: the clock time, thread, padded level, optional logger, message.
WITH_LOGGER = "with_logger"
WITHOUT_LOGGER = "without_logger"

# The four reports computed over a log and their default folder names.
REPORT_NAMES = ("level_counts", "level_distribution", "error_intervals", "max_message_length")
