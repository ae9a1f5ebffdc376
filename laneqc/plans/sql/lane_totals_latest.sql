with per_file as (
  select s.RunId, c.LaneNumber as Lane, s.file_path, any_value(s.file_mtime) as file_mtime,
    sum(coalesce(c.TotalClustersRaw, 0))::bigint as Total_cluster_raw, sum(coalesce(c.TotalClustersPF, 0))::bigint as Total_cluster_pf,
    sum(coalesce(c.Yield, 0))::bigint as Total_yield
  from stats_files s, unnest(s.ConversionResults) as t(c) where c is not null and c.LaneNumber is not null group by all
)
select RunId, Lane, file_path, file_mtime, Total_cluster_raw, Total_cluster_pf, Total_yield from per_file
qualify row_number() over (partition by RunId, Lane order by file_mtime desc, file_path collate "C" desc) = 1
