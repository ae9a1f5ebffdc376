with qs as (
  select run_folder, Lane, SampleID, case when index2 is null or index2 = '' then "index" else "index" || '-' || index2 end as "Index",
    coalesce(sum(Yield), 0)::bigint as Yield, avg(MeanQualityScorePF) as Mean_quality_pf, avg(PctQ30) as Pct_q30
  from (select distinct * from quality_metrics) where not starts_with(ReadNumber, 'I') and "index" is not null group by all
)
select * from qs
