"""Issue-tracker history on Spark: rewind, publish, replay and analyse a tracker's change log."""

__version__ = "0.1.0"
