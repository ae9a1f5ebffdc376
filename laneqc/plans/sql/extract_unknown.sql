select s.file_path, s.RunId, u.Lane as Lane, e.key as Barcode, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null
