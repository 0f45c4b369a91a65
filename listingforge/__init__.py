"""Spark jobs for grading and correcting a catalogue of used-equipment listings.

The package rebuilds two catalogue jobs as distributed Spark plans:

* grading: build one feature row per listing from the asset, quote-line and
  media tables, train a multinomial naive Bayes text classifier on the
  least-demanded 55% of listings, refuse to write unless holdout accuracy
  reaches 0.7, then regrade listings and queue website sync events;
* reassignment: move every listing whose name contains a phrase to one
  manufacturer, with a preview, a CSV change log that can undo it, a new
  asset snapshot, sync events and a reconciliation report.

Around them sit data-quality reports, approximate sketches and Structured
Streaming versions of the incremental parts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
