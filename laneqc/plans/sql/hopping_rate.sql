select run_folder, Lane, Expected_reads, Hopped_reads,
  case when Expected_reads + Hopped_reads = 0 then null
       else Hopped_reads::double / (Expected_reads + Hopped_reads) * 100 end as Pct_hopped
from (
  select run_folder, Lane,
    coalesce(sum(NumReads) filter (where SampleID is not null), 0)::bigint as Expected_reads,
    coalesce(sum(NumReads) filter (where SampleID is null), 0)::bigint as Hopped_reads
  from (select distinct * from index_hopping_counts)
  group by all
)
