select s.file_path, s.RunId, c.LaneNumber as Lane, c.TotalClustersRaw as Total_cluster_raw, c.TotalClustersPF as Total_cluster_pf, c.Yield as Total_yield
  from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null
