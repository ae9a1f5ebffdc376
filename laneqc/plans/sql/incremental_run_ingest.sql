with lane_summary as (
  select RunId, Lane, coalesce(sum(Total_cluster_raw), 0)::bigint as Total_cluster_raw,
    coalesce(sum(Total_cluster_pf), 0)::bigint as Total_cluster_pf, coalesce(sum(Total_yield), 0)::bigint as Total_yield
  from (select s.file_path, s.RunId, c.LaneNumber as Lane, c.TotalClustersRaw as Total_cluster_raw, c.TotalClustersPF as Total_cluster_pf, c.Yield as Total_yield
  from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null) where Lane is not null group by RunId, Lane
)
select * from lane_summary
