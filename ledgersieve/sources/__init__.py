from pyspark import cloudpickle

from ledgersieve.sources import (
    decoding,
    formats,
    layouts,
    quoting,
    storage,
    summaries,
    xlsx,
)

# Pickle the modules used in tasks by value, so executors don't need this package installed.
for _module in (decoding, formats, layouts, quoting, storage, summaries, xlsx):
    cloudpickle.register_pickle_by_value(_module)
