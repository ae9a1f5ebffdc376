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
), folders as (
  select file_path, run_folder from stats_files
), unknown as (
  select run_folder, u.Lane as Lane, split_part(e.key, '+', 1) as u7,
    case when contains(e.key, '+') then substr(e.key, instr(e.key, '+') + 1) else '' end as u5, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null
  union all
  select run_folder, Lane, "index", coalesce(index2, ''), NumReads from (select distinct * from top_unknown_barcodes)
), barcodes as (
  select run_folder, Lane, u7, u5, coalesce(sum(Reads), 0)::bigint as Reads from unknown group by all
), listed as (
  select f.run_folder, s.Lane, split_part(Index_seq, '+', 1) as i7,
    case when contains(Index_seq, '+') then substr(Index_seq, instr(Index_seq, '+') + 1) else '' end as i5
  from samples s join folders f using (file_path) where Index_seq <> ''
  union
  select run_folder, Lane, split_part(IndexSequence, '-', 1),
    case when contains(IndexSequence, '-') then substr(IndexSequence, instr(IndexSequence, '-') + 1) else '' end
  from demux_stats where IndexSequence <> ''
), pairs as (
  select distinct * from listed where Lane is not null
), settings as (
  select unnest([0, 1, 2]) as m
), hits as (
  select a.run_folder, a.Lane, m, a.Reads, count(*) as n
  from (select run_folder, Lane, u7 as i7, u5 as i5, Reads from barcodes) a join pairs b on a.run_folder = b.run_folder and a.Lane = b.Lane, settings
  where (length(a.i7) = length(b.i7) and len(list_filter(generate_series(1, length(a.i7)), lambda p: substr(a.i7, p, 1) <> substr(b.i7, p, 1))) <= m) and (length(a.i5) = length(b.i5) and len(list_filter(generate_series(1, length(a.i5)), lambda p: substr(a.i5, p, 1) <> substr(b.i5, p, 1))) <= m)
  group by a.run_folder, a.Lane, m, a.i7, a.i5, a.Reads
), gains as (
  select run_folder, Lane, m, count(*) filter (where n = 1) as N_barcodes, sum(Reads) filter (where n = 1) as Reads,
    sum(Reads) filter (where n > 1) as Ambiguous_reads from hits group by all
), collisions as (
  select a.run_folder, a.Lane, m, count(distinct (a.i7, a.i5)) as N_colliding
  from pairs a join pairs b on a.run_folder = b.run_folder and a.Lane = b.Lane and (a.i7, a.i5) <> (b.i7, b.i5), settings
  where (length(a.i7) = length(b.i7) and len(list_filter(generate_series(1, length(a.i7)), lambda p: substr(a.i7, p, 1) <> substr(b.i7, p, 1))) <= 2 * m) and (length(a.i5) = length(b.i5) and len(list_filter(generate_series(1, length(a.i5)), lambda p: substr(a.i5, p, 1) <> substr(b.i5, p, 1))) <= 2 * m) group by all
)
select run_folder, Lane, m as Mismatches, coalesce(N_barcodes, 0) as N_barcodes, coalesce(Reads, 0)::bigint as Reads,
  coalesce(Ambiguous_reads, 0)::bigint as Ambiguous_reads, coalesce(N_colliding, 0) as N_colliding
from (select distinct run_folder, Lane, m from pairs, settings) left join gains using (run_folder, Lane, m) left join collisions using (run_folder, Lane, m)
