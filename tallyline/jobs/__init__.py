"""Run plans with text file input and output, including reject handling, checkpoints, restarts and verification."""

from tallyline.jobs.replay import recovered_lines, replay_rejects
from tallyline.jobs.runner import LineCounts, run_chain, run_job
from tallyline.jobs.suite import run_suite
from tallyline.jobs.verify import compare_outputs, verify_output

__all__ = [
    "LineCounts",
    "compare_outputs",
    "recovered_lines",
    "replay_rejects",
    "run_chain",
    "run_job",
    "run_suite",
    "verify_output",
]
