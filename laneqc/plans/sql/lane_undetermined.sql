select RunId, Lane, Total_cluster_pf, Undetermined_reads,
  case when Total_cluster_pf = 0 then null else Undetermined_reads::double / Total_cluster_pf * 100 end as Pct_undetermined
from (
  select s.RunId, c.LaneNumber as Lane, coalesce(sum(c.TotalClustersPF), 0)::bigint as Total_cluster_pf,
    coalesce(sum(c.Undetermined.NumberReads), 0)::bigint as Undetermined_reads
  from stats_files s, unnest(s.ConversionResults) as t(c)
  where c.LaneNumber is not null
  group by all
)
