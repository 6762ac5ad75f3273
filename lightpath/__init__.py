"""lightpath: Spark jobs for optical switch fleet telemetry and control.

Fiber cross-connect switches (``ofs``) report their state as XML lists of
ingress -> egress port pairs; wave shaper switches (``wss16000a``) report
tab-separated spectrum slices.  Collectors publish each poll as a JSON
snapshot on a broker topic.  This package turns captured polls, broker
records, connection plan files and delete requests into tables:

* ``functions``  column expressions: JSON, XML, TSV and CSV codecs, checked casts
* ``sources``    readers for the fleet tables and the snapshot topics
* ``operators``  DataFrame -> DataFrame steps (decode, flatten, gate, history,
                 provisioning, statistics)
* ``streaming``  replay-safe micro-batch sinks and the streaming jobs
* ``plans``      end-to-end jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
