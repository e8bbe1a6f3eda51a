WITH {{records}}
SELECT topic, kpartition, koffset, value, ingest_ts FROM rec
