select file_path, RunId, len(list_filter(ConversionResults, lambda c: c is not null))::bigint as n_lanes,
  coalesce(list_sum(list_transform(list_filter(ConversionResults, lambda c: c is not null), lambda c: coalesce(len(list_filter(c.DemuxResults, lambda d: d is not null)), 0))), 0)::bigint as n_samples,
  coalesce(list_sum(list_transform(list_filter(UnknownBarcodes, lambda u: u is not null), lambda u: coalesce(cardinality(u.Barcodes), 0))), 0)::bigint as n_unknown
from stats_files
