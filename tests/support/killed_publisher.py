"""Simulate a crash during publishing: run a report, then kill this process and its JVM between the two file renames.

Start this script as the leader of a new process group. It sends SIGKILL to that group only.
"""

import os
import signal
import sys

from spokeflow.cli import main
from spokeflow.session import build_session
from spokeflow.sources.locations import Location

if __name__ == "__main__":
    shared, *arguments = sys.argv[1:]
    build_session(
        "local[1]", {"spark.checkpoint.dir": shared, "spark.local.dir": shared}
    )
    replace = Location.replace

    def replace_or_die(source, target):
        if target.name == "hard_test.txt":
            os.killpg(os.getpid(), signal.SIGKILL)
        replace(source, target)

    Location.replace = replace_or_die
    main(arguments)
