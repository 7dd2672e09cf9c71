"""Structured Streaming forms of the change jobs.

Every stream reads files as they land in a folder, in micro-batches, and
handles each batch with ``foreachBatch``. A batch's output is written to a
folder named by its batch id with overwrite, so a batch that Spark replays
after a failure writes the same files again instead of adding rows, and
the checkpoint lets a stopped stream resume where it left off.

Changes can arrive late and out of order, and a late change can alter the
effect of later ones. So a batch never applies its rows on top of the
previous result; Spark's state store keeps the history of every key, each batch
derives its own keys anew from their whole history, and readers take, per key,
the rows of the latest batch that touched it. No watermark is used: no change
is ever dropped for lateness.
"""
