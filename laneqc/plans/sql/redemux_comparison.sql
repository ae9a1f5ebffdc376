with lane_el as (
  select s.file_path, s.RunId, li, s.ConversionResults[li] as c
  from stats_files s, unnest(generate_series(1, len(s.ConversionResults))) as t(li)
), sample_el as (
  select l.file_path, l.RunId, l.li, si, l.c.LaneNumber as Lane, l.c.DemuxResults[si] as d
  from lane_el l, unnest(generate_series(1, coalesce(len(l.c.DemuxResults), 0))) as t(si)
  where l.c is not null
), samples as (
  select file_path, RunId, li, si, Lane, d.SampleId as Sample_ID, d.SampleName as Sample_Name,
    d.IndexMetrics[1].IndexSequence as Index_seq, d.NumberReads as Num_reads,
    d.IndexMetrics[1].MismatchCounts['0'] as Perfect_barcode,
    d.IndexMetrics[1].MismatchCounts['1'] as One_mismatch, d.Yield as Yield,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0))), 0)::bigint as Yield_q30,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0))), 0)::bigint as Qual_score_sum
  from sample_el where d is not null
), held as (
  select distinct s.RunId as Run, l.c.LaneNumber as Lane, s.run_folder, s.file_mtime from lane_el l join stats_files s using (file_path)
  where l.c.LaneNumber is not null
  union
  select distinct regexp_extract(run_folder, '^.*?/facility/seqdata/([^/]+)', 1), Lane, run_folder, file_mtime from demux_stats where Lane is not null
), reads as (
  select s.run_folder, x.Lane, x.Sample_ID, coalesce(sum(x.Num_reads), 0)::bigint as Reads, false as rest
  from samples x join stats_files s using (file_path) where x.Sample_ID is not null group by all
  union all
  select s.run_folder, l.c.LaneNumber, 'Undetermined', coalesce(sum(l.c.Undetermined.NumberReads), 0)::bigint, true
  from lane_el l join stats_files s using (file_path) where l.c.Undetermined is not null group by all
  union all
  select run_folder, Lane, SampleID, coalesce(sum(NumReads), 0)::bigint, SampleID = 'Undetermined'
  from (select distinct * from demux_stats) where SampleID is not null group by all
), ends as (
  select Run, Lane, first(run_folder order by file_mtime, run_folder) as First_folder, last(run_folder order by file_mtime, run_folder) as Last_folder
  from held group by Run, Lane having count(distinct run_folder) > 1
), a as (
  select e.*, r.Sample_ID, sum(r.Reads) as Reads from ends e join reads r on r.run_folder = First_folder and r.Lane = e.Lane group by all
), b as (
  select e.*, r.Sample_ID, sum(r.Reads) as Reads from ends e join reads r on r.run_folder = Last_folder and r.Lane = e.Lane group by all
)
select Run, Lane, Sample_ID, First_folder, Last_folder, a.Reads::bigint as Reads_first, b.Reads::bigint as Reads_last
from a full join b using (Run, Lane, Sample_ID, First_folder, Last_folder)
